WITH means AS (
    SELECT campaign_id, suite, input_size, contender,
           (sum(ms_per_op) * 10000)::HUGEINT / (count(*) * 10000) AS ms, avg(bytes_per_op) AS bytes
    FROM bench_results WHERE ms_per_op > 0 AND input_size IS NOT NULL AND batch_size IS NULL
    GROUP BY ALL
)
SELECT campaign_id, suite, input_size, rival.contender AS baseline, rival.ms AS baseline_ms,
       bulk.ms AS bulk_ms, (rival.ms - bulk.ms) * 100 / rival.ms AS percent_less_time,
       input_size * 1e3 / bulk.ms AS bulk_rows_per_second
FROM means bulk JOIN means rival USING (campaign_id, suite, input_size)
WHERE bulk.contender = 'publicCopy' AND rival.contender <> 'publicCopy'
