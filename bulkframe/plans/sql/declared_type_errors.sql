WITH checked AS (
    SELECT upload_id, record_id,
           row_number() OVER (PARTITION BY upload_id ORDER BY record_id) AS record_position,
           length(grade) = 1 AS grade,
           regexp_full_match(trace_no, '[+-]?[0-9]+') AS trace_no,
           regexp_full_match(device, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
               AS device,
           stage IN ('READY', 'DONE') AS stage,
           shift_nanos BETWEEN 0 AND 86399999999999 AS shift_nanos,
           offset_seconds BETWEEN -64800 AND 64800 AS offset_seconds
    FROM inspection_feed
)
SELECT upload_id, record_position, record_id, column_name
FROM (UNPIVOT checked ON grade, trace_no, device, stage, shift_nanos, offset_seconds
      INTO NAME column_name VALUE fits)
WHERE NOT fits
