WITH members AS (
    SELECT known_user, min(week_start_date) AS cohort_week,
        count(*) OVER (PARTITION BY min(week_start_date)) AS cohort_users
    FROM dated_fact WHERE known_user IS NOT NULL GROUP BY known_user
)
SELECT cohort_week, ((week_start_date - cohort_week) // 7)::INT AS weeks_since, cohort_users,
    count(DISTINCT known_user) AS active_users, active_users / cohort_users AS retention
FROM dated_fact JOIN members USING (known_user)
GROUP BY cohort_week, weeks_since, cohort_users
