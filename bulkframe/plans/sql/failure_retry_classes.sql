WITH events AS (
    SELECT DISTINCT *, if(error_class IS NULL, 'success', 'error') AS outcome FROM operation_events
)
SELECT operation,
       CASE WHEN sql_state IS NULL THEN 'client'
            WHEN sql_state LIKE '23%' THEN 'constraint'
            WHEN sql_state LIKE '08%' THEN 'connection'
            WHEN sql_state = '25P02' THEN 'aborted_transaction'
            WHEN sql_state IN ('42P01', '3F000') THEN 'missing_target'
            ELSE 'other' END AS failure_class,
       count(*) AS failures, sum(duration_us)::BIGINT AS lost_us,
       max(finished_at) AS last_failed_at, count(*) / max(calls) AS failure_share
FROM (SELECT *, count(*) OVER (PARTITION BY operation) AS calls FROM events)
WHERE outcome = 'error' GROUP BY ALL
