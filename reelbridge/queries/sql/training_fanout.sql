WITH joined AS (
    SELECT title, count(*) AS view_rows, count(DISTINCT (locations, director, cast_member)) AS distinct_inputs
    FROM warehouse_movies JOIN film_locations USING (title) JOIN movies_full USING (title)
    GROUP BY title
)
SELECT title,
       (SELECT count(*) FROM warehouse_movies WHERE title = joined.title) AS movie_rows,
       (SELECT count(*) FROM film_locations WHERE title = joined.title) AS location_rows,
       (SELECT count(*) FROM movies_full WHERE title = joined.title) AS feature_rows,
       view_rows,
       distinct_inputs,
       view_rows / sum(view_rows) OVER () AS share
FROM joined
