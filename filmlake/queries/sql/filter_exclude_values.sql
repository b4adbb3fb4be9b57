SELECT * FROM credits WHERE role_name IS DISTINCT FROM 'Writer' AND role_name IS DISTINCT FROM 'Director'
