WITH RECURSIVE links AS (
    SELECT DISTINCT a.movie_id, b.movie_id AS namesake
    FROM warehouse_movies AS a JOIN warehouse_movies AS b USING (title)
), reached AS (
    SELECT movie_id, movie_id AS origin FROM warehouse_movies
    UNION
    SELECT namesake, origin FROM reached JOIN links USING (movie_id)
), labelled AS (
    SELECT movie_id, min(origin) AS cluster_id FROM reached GROUP BY movie_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT movie_id) AS cluster_movies, count(DISTINCT title) AS cluster_titles
    FROM labelled JOIN warehouse_movies USING (movie_id)
    GROUP BY cluster_id
)
SELECT movie_id, cluster_id, cluster_movies, cluster_titles FROM labelled JOIN clusters USING (cluster_id)
