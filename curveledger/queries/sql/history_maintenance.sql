WITH ${valid}, evidence AS (FROM valid), ${versions}
SELECT * FROM versions
