WITH means AS (
    SELECT campaign_id, suite, input_size, contender,
           (sum(ms_per_op) * 10000)::HUGEINT / (count(*) * 10000) AS ms, avg(bytes_per_op) AS bytes
    FROM bench_results WHERE ms_per_op > 0 AND input_size IS NOT NULL AND batch_size IS NULL
    GROUP BY ALL
)
SELECT campaign_id, suite, input_size,
       if(base.contender = 'directCopy', 'adapter', 'observability') AS overhead,
       base.ms AS base_ms, measured.ms AS measured_ms,
       (measured.ms - base.ms) * 100 / base.ms AS time_delta_percent,
       (measured.bytes - base.bytes) * 100 / nullif(base.bytes, 0) AS allocation_delta_percent
FROM means base JOIN means measured USING (campaign_id, suite, input_size)
WHERE (base.contender = 'directCopy' AND measured.contender = 'publicCopy')
   OR (base.contender = 'metricsOff' AND measured.contender = 'metricsOn')
