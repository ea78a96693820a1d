SELECT title, l.locations AS location, f.director, f.cast_member, f.imdb_votes, f.rated, f.year, f.imdb_rating
FROM warehouse_movies JOIN film_locations AS l USING (title) JOIN movies_full AS f USING (title)
