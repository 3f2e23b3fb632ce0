WITH records AS (
    SELECT upload_id, CASE WHEN id <> 0 THEN 'assigned' ELSE 'generated' END AS policy,
           row_number() OVER upload AS place, first_value(policy) OVER upload AS id_policy
    FROM inspection_feed WINDOW upload AS (PARTITION BY upload_id ORDER BY record_id)
)
SELECT upload_id, id_policy,
       count(*) FILTER (policy = 'generated') AS generated_rows,
       count(*) FILTER (policy = 'assigned') AS assigned_rows,
       min(place) FILTER (policy <> id_policy) AS error_position
FROM records GROUP BY upload_id, id_policy
