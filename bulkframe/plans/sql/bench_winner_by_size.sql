WITH means AS (
    SELECT campaign_id, suite, input_size, contender,
           (sum(ms_per_op) * 10000)::HUGEINT / (count(*) * 10000) AS ms, avg(bytes_per_op) AS bytes
    FROM bench_results WHERE ms_per_op > 0 AND input_size IS NOT NULL AND batch_size IS NULL
    GROUP BY ALL
),
winners AS (
    SELECT campaign_id, suite, input_size,
           first(contender ORDER BY ms, contender) AS winner, min(ms) AS winner_ms
    FROM means GROUP BY ALL HAVING count(*) > 1
)
SELECT *, lag(winner) OVER (PARTITION BY campaign_id, suite ORDER BY input_size) AS previous_winner,
       coalesce(previous_winner <> winner, false) AS winner_changed
FROM winners
