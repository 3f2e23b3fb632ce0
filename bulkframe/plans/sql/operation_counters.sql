WITH events AS (
    SELECT DISTINCT *, if(error_class IS NULL, 'success', 'error') AS outcome FROM operation_events
)
SELECT operation, count(*) FILTER (outcome = 'success') AS successful_calls,
       coalesce(sum(row_count) FILTER (outcome = 'success'), 0)::BIGINT AS total_rows,
       CASE WHEN operation = 'insert'
            THEN coalesce(sum(batches) FILTER (outcome = 'success'), 0)::BIGINT
       END AS total_batches,
       total_rows / nullif(successful_calls, 0) AS rows_per_call
FROM events GROUP BY operation
