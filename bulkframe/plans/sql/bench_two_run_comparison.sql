WITH cases AS (
    SELECT campaign_id, suite, contender, input_size, batch_size,
           avg(ms_per_op) FILTER (run_no = 1) AS run1_ms,
           avg(ms_per_op) FILTER (run_no = 2) AS run2_ms
    FROM bench_results WHERE ms_per_op > 0
    GROUP BY ALL HAVING run1_ms IS NOT NULL AND run2_ms IS NOT NULL
)
SELECT *, (run1_ms + run2_ms) / 2 AS mean_ms, input_size * 1e3 / mean_ms AS rows_per_second,
       abs(run1_ms - run2_ms) * 100 / mean_ms AS variation_percent
FROM cases
