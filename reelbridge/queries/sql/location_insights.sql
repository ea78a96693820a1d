SELECT movie_id, title, numLoc, plot, rank() OVER (ORDER BY numLoc DESC) AS movie_rank
FROM warehouse_movies
JOIN (SELECT title, count(*) AS numLoc FROM film_locations GROUP BY title) USING (title)
ORDER BY numLoc DESC
