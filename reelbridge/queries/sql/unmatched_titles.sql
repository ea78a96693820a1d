SELECT 'movies' AS side, title, count(*) AS n_rows, count(*) / (SELECT count(*) FROM warehouse_movies) AS share
FROM warehouse_movies ANTI JOIN film_locations USING (title)
GROUP BY title
UNION ALL
SELECT 'locations', title, count(*), count(*) / (SELECT count(*) FROM film_locations)
FROM film_locations ANTI JOIN warehouse_movies USING (title)
GROUP BY title
