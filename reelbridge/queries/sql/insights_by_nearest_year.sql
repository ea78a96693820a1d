WITH shoots AS (
    SELECT title, release_year, count(*) AS n FROM film_locations GROUP BY title, release_year
), ranked AS (
    SELECT movie_id, title, n,
           row_number() OVER (
               PARTITION BY title, release_year
               ORDER BY abs(year::HUGEINT - release_year) NULLS LAST, movie_id) AS nearness
    FROM warehouse_movies JOIN shoots USING (title)
), assigned AS (
    SELECT movie_id, title, sum(if(nearness = 1, n, 0))::BIGINT AS numLoc FROM ranked GROUP BY movie_id, title
)
SELECT *, (sum(numLoc) OVER (PARTITION BY title))::BIGINT AS title_numloc FROM assigned
