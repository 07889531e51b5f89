WITH active AS (SELECT DISTINCT known_user, date_day FROM dated_fact WHERE known_user IS NOT NULL)
SELECT d.date_day, count(DISTINCT known_user) FILTER (a.date_day = d.date_day) AS users_1d,
    count(DISTINCT known_user) FILTER (a.date_day > d.date_day - 7) AS users_7d,
    count(DISTINCT known_user) AS users_30d, users_1d / nullif(users_30d, 0) AS stickiness
FROM dim_date d LEFT JOIN active a ON a.date_day BETWEEN d.date_day - 29 AND d.date_day
WHERE d.date_day BETWEEN (SELECT min(date_day) FROM active) AND (SELECT max(date_day) FROM active)
GROUP BY d.date_day
