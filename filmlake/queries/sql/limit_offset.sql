-- uses: browse_titles
SELECT place::INT AS place, movie_id, title FROM browse_titles WHERE page_number = 1
