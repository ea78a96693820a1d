WITH credits AS (
    SELECT DISTINCT director, cast_member, title, year, imdb_rating
    FROM movies_full
    WHERE title IS NOT NULL AND director IS NOT NULL AND isfinite(imdb_rating)
), pairs AS (
    SELECT director, cast_member, count(*) AS n_movies, avg(imdb_rating) AS pair_mean
    FROM credits
    WHERE cast_member IS NOT NULL
    GROUP BY director, cast_member
    HAVING count(*) >= 2
), directors AS (
    SELECT director, count(*) AS director_movies, avg(imdb_rating) AS director_mean
    FROM (SELECT DISTINCT director, title, year, imdb_rating FROM credits)
    GROUP BY director
)
SELECT * FROM pairs JOIN directors USING (director)
