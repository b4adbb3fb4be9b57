SELECT * FROM movies WHERE release_year >= 2017 AND rating >= 7
