WITH titles AS (
    SELECT locations AS location, count(*) AS n, sum(imdb_rating) AS total
    FROM warehouse_movies JOIN film_locations USING (title) JOIN movies_full USING (title)
    WHERE isfinite(imdb_rating)
    GROUP BY locations, title
)
SELECT location,
       sum(n)::BIGINT AS n_rows,
       sum(total) / sum(n) AS row_mean,
       count(*) AS n_titles,
       avg(total / n) AS title_mean
FROM titles
GROUP BY location
