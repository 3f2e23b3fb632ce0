WITH means AS (
    SELECT campaign_id, suite, contender, input_size, batch_size,
           avg(ms_per_op) AS mean_ms, avg(bytes_per_op) AS mean_bytes
    FROM bench_results WHERE ms_per_op > 0 AND input_size IS NOT NULL AND batch_size IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, m.input_size * 1e3 / m.mean_ms AS rows_per_second,
       (base.mean_ms - m.mean_ms) * 100 / base.mean_ms AS percent_less_time
FROM means m LEFT JOIN (FROM means WHERE batch_size = 1000) base
    USING (campaign_id, suite, contender, input_size)
