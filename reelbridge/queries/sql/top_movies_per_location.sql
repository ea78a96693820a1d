SELECT locations AS location,
       (row_number() OVER (PARTITION BY locations ORDER BY count(*) DESC, title))::INTEGER AS place,
       title,
       count(*) AS n_shoots,
       count(*) OVER (PARTITION BY locations) AS n_titles
FROM film_locations SEMI JOIN warehouse_movies USING (title)
WHERE locations IS NOT NULL
GROUP BY locations, title
QUALIFY place <= 3
