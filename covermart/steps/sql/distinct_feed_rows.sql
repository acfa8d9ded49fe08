SELECT DISTINCT * FROM submissions
