SELECT 'new' AS target, movie_id, title, numLoc, plot
FROM warehouse_movies
JOIN (SELECT title, count(*) AS numLoc FROM film_locations GROUP BY title) USING (title)
UNION ALL
SELECT 'existing', movie_id, title, numloc, plot FROM stored_insights
