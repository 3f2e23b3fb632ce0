WITH framed AS (
    SELECT record_id, list_transform([remark, grade], lambda v: CASE
        WHEN v IS NULL THEN '\N'
        WHEN v IN ('', '\.') OR regexp_matches(v, '\\N|[,"\r\n]')
            THEN '"' || replace(v, '"', '""') || '"'
        ELSE v END) AS fields
    FROM inspection_feed
)
SELECT record_id, fields[1] AS remark_field, fields[2] AS grade_field FROM framed
