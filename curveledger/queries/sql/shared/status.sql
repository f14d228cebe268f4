CASE WHEN state = 'COMPLETED' AND flagged_records = 0 THEN 'HEALTHY' ELSE 'ATTENTION NEEDED' END
