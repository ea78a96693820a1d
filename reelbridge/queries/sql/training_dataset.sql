SELECT locations AS location, director, cast_member, imdb_rating, count(*) AS weight
FROM warehouse_movies JOIN film_locations USING (title) JOIN movies_full USING (title)
WHERE isfinite(imdb_rating)
GROUP BY locations, director, cast_member, imdb_rating
