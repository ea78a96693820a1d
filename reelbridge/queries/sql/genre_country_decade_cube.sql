WITH movies AS (
    SELECT *, year - (year % 10 + 10) % 10 AS decade FROM movies_full WHERE title IS NOT NULL
), members AS (
    SELECT grouping(genre, country, decade)::INTEGER AS rolled_up, genre, country, decade,
           if(isfinite(imdb_rating), imdb_rating, NULL) AS rating
    FROM movies
    GROUP BY title, year, imdb_rating, CUBE (genre, country, decade)
)
SELECT rolled_up, genre, country, decade,
       count(*) AS n_movies, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM members
GROUP BY rolled_up, genre, country, decade
