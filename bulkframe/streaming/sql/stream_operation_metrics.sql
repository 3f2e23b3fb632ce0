WITH events AS (
    SELECT DISTINCT *, if(error_class IS NULL, 'success', 'error') AS outcome FROM operation_events
)
SELECT to_timestamp(floor(epoch_us(finished_at) / 3600000000) * 3600) AS hour_start,
       operation, outcome, count(*) AS calls,
       sum(duration_us)::BIGINT AS total_us, max(duration_us) AS max_us,
       coalesce(sum(row_count) FILTER (outcome = 'success'), 0)::BIGINT AS total_rows,
       coalesce(sum(batches) FILTER (outcome = 'success' AND operation = 'insert'), 0)::BIGINT
           AS total_batches
FROM events GROUP BY ALL
