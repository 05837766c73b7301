
SELECT * FROM slice
