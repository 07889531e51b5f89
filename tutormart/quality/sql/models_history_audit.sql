SELECT v.model_id, count(*) AS versions, count(*) FILTER (v.valid_from > p.valid_to) AS gap_count,
    sum(greatest(date_diff('microsecond', p.valid_to, v.valid_from), 0)) / 3600e6 AS gap_hours,
    count(*) FILTER (v.valid_from < p.valid_to) AS overlap_count,
    count(*) - count(DISTINCT v.model_sk) AS repeated_keys, bool_or(v.is_current) AS is_listed
FROM dim_models v
LEFT JOIN dim_models p ON p.model_id = v.model_id AND p.version_no = v.version_no - 1
GROUP BY v.model_id
