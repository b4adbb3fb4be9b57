SELECT * FROM actors WHERE age BETWEEN 30 AND 50
