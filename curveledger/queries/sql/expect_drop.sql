WITH ${valid}
SELECT * FROM valid
