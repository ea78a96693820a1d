WITH fresh AS (
    SELECT DISTINCT movie_id, title, shoots
    FROM warehouse_movies
    JOIN (SELECT title, count(*) AS shoots FROM film_locations GROUP BY title) USING (title)
), old AS (
    SELECT movie_id, title, max(numloc) AS old_numloc, true AS was_stored
    FROM stored_insights
    WHERE movie_id IS NOT NULL AND title IS NOT NULL
    GROUP BY movie_id, title
)
SELECT movie_id,
       title,
       CASE WHEN was_stored IS NULL THEN 'insert'
            WHEN shoots IS NULL THEN 'delete'
            WHEN shoots = old_numloc THEN 'keep'
            ELSE 'update' END AS action,
       old_numloc,
       shoots AS numLoc
FROM fresh FULL JOIN old USING (movie_id, title)
