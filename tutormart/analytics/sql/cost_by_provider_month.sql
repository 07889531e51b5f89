WITH bills AS (
    SELECT month_start_date AS month_start, provider, count(*) AS messages,
        sum(total_tokens)::BIGINT AS total_tokens, sum(total_cost) AS cost
    FROM dated_fact JOIN dim_models USING (model_id, version_no)
    GROUP BY ALL
)
SELECT b.* EXCLUDE (cost), b.cost::DOUBLE AS total_cost,
    b.cost::DOUBLE / nullif(sum(b.cost) OVER (PARTITION BY b.month_start), 0) AS cost_share,
    earlier.cost::DOUBLE AS previous_cost
FROM bills b
LEFT JOIN bills earlier
    ON earlier.provider = b.provider AND earlier.month_start + INTERVAL 1 MONTH = b.month_start
