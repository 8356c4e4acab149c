SELECT DISTINCT * FROM films
