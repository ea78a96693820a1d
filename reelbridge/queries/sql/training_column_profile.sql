WITH joined AS (
    SELECT title, l.locations AS location, f.* EXCLUDE (title)
    FROM warehouse_movies JOIN film_locations AS l USING (title) JOIN movies_full AS f USING (title)
), cells AS (
    SELECT 'title' AS column_name, title AS text, NULL::DOUBLE AS number FROM joined
    UNION ALL SELECT 'location', location, NULL FROM joined
    UNION ALL SELECT 'director', director, NULL FROM joined
    UNION ALL SELECT 'cast_member', cast_member, NULL FROM joined
    UNION ALL SELECT 'rated', rated, NULL FROM joined
    UNION ALL SELECT 'imdb_votes', imdb_votes::VARCHAR, imdb_votes FROM joined
    UNION ALL SELECT 'year', year::VARCHAR, year FROM joined
    UNION ALL SELECT 'imdb_rating', rating::VARCHAR, rating
              FROM (SELECT if(isfinite(imdb_rating), imdb_rating, NULL) AS rating FROM joined)
)
SELECT column_name,
       count(repeats) AS n_rows,
       count(repeats) - count(text) AS n_null,
       count(DISTINCT text) AS n_distinct,
       coalesce(max(repeats), 0) AS top_count,
       min(number) AS min_value,
       max(number) AS max_value,
       avg(number) AS mean_value,
       stddev_pop(number) AS stddev_value
FROM (SELECT unnest(['title', 'location', 'director', 'cast_member', 'rated', 'imdb_votes', 'year', 'imdb_rating'])
          AS column_name)
LEFT JOIN (SELECT *, count(text) OVER (PARTITION BY column_name, text) AS repeats FROM cells) USING (column_name)
GROUP BY column_name
