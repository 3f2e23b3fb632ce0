WITH events AS (
    SELECT DISTINCT *, if(error_class IS NULL, 'success', 'error') AS outcome FROM operation_events
)
SELECT operation, outcome, if(outcome = 'success', 'none', 'error') AS error_tag,
       count(*) AS calls, sum(duration_us)::BIGINT AS total_us, max(duration_us) AS max_us,
       avg(duration_us) / 1000 AS mean_ms
FROM events GROUP BY ALL
