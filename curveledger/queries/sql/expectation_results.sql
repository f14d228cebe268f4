WITH ${logged}
SELECT curve_id, update_id,
    row_number() OVER (PARTITION BY curve_id, update_id ORDER BY dataset NULLS FIRST, rule_name NULLS FIRST)::INT AS position,
    dataset, rule_name, sum(passed)::BIGINT AS passed_records, sum(failed)::BIGINT AS failed_records,
    if(coalesce(sum(failed), 0) = 0, 'PASS', 'FAIL') AS verdict
FROM rule_entries
WHERE update_id IS NOT NULL
GROUP BY curve_id, update_id, dataset, rule_name
