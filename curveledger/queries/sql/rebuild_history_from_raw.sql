WITH ${raw_cells}, ${typed}, evidence AS (FROM valid), ${versions}
SELECT * FROM versions
