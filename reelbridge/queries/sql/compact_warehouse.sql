SELECT movie_id, title, lead_actor, year, plot,
       count(*) AS copies,
       count(*) OVER (PARTITION BY movie_id) AS versions
FROM warehouse_movies
GROUP BY movie_id, title, lead_actor, year, plot
