WITH ${valid}, ${newest}, ${metrics}
SELECT * FROM metrics
