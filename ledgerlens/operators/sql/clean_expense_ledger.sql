
SELECT * FROM clean
