WITH used AS (
    SELECT title, locations, count(*) OVER (PARTITION BY locations) AS titles
    FROM film_locations
    WHERE title IS NOT NULL AND locations IS NOT NULL
    GROUP BY title, locations
)
SELECT a.locations AS location_a,
       b.locations AS location_b,
       count(*) AS shared_titles,
       count(*) / (a.titles + b.titles - count(*)) AS overlap
FROM used AS a JOIN used AS b ON a.title = b.title AND a.locations < b.locations
GROUP BY a.locations, b.locations, a.titles, b.titles
HAVING count(*) >= 2
