WITH cases AS (
    SELECT campaign_id, suite, contender, input_size, batch_size,
           avg(ms_per_op) FILTER (run_no = 1) AS run1_ms,
           avg(ms_per_op) FILTER (run_no = 2) AS run2_ms
    FROM bench_results WHERE ms_per_op > 0
    GROUP BY ALL HAVING run1_ms IS NOT NULL AND run2_ms IS NOT NULL
),
changes AS (
    SELECT campaign_id, input_size, abs(run1_ms - run2_ms) * 100 / run1_ms AS change,
           unnest(['all', 'large']) AS scope
    FROM cases
)
SELECT campaign_id, scope, count(*) AS cases, quantile_disc(change, 0.5) AS median_percent,
       avg(change) AS mean_percent, max(change) AS max_percent
FROM changes WHERE scope = 'all' OR input_size >= 1000 GROUP BY ALL
