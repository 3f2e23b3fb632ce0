WITH delivered AS (
    SELECT file_id, declared_rows, count(*) AS deliveries,
           if(content = '' OR ends_with(content, chr(10)), content, content || chr(10)) AS body
    FROM copy_files GROUP BY ALL
),
files AS (
    SELECT *, CASE WHEN regexp_full_match(body, '(("([^"]|"")*"|[^",\r\n]*)[,\n])*')
        THEN regexp_extract_all(body, '([^"\n]|"[^"]*")*\n') END AS lines
    FROM delivered
),
records AS (
    SELECT file_id, record_no, list_transform(
        regexp_extract_all(line, '("(?:[^"]|"")*"|[^",\n]*)[,\n]', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), nullif(f, '\N'))) AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no
          FROM files)
),
cells AS (
    SELECT file_id, record_no, unnest(fields) AS v, unnest(['id', 'code', 'description', 'amount',
           'active', 'business_date', 'created_at', 'note']) AS column_name
    FROM records WHERE len(fields) = 8
),
errors AS (
    SELECT file_id, record_no, column_name, CASE
        WHEN v IS NULL THEN CASE WHEN column_name <> 'note' THEN 'null_value' END
        WHEN length(v) > MAP {'code': 32, 'description': 160, 'note': 80}[column_name]
            THEN 'too_long'
        WHEN NOT regexp_full_match(v, MAP {
            'id': '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}',
            'amount': '-?\d{1,17}\.\d\d',
            'active': 'true|false',
            'business_date': '\d{4}-\d\d-\d\d',
            'created_at': '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z'
        }[column_name]) THEN 'bad_format'
        WHEN column_name IN ('business_date', 'created_at')
         AND (try_cast(v[:10] AS DATE) IS NULL OR starts_with(v, '0000')) THEN 'bad_format'
    END AS problem
    FROM cells WHERE problem IS NOT NULL
)
SELECT file_id, record_no, fields[1] AS id, fields[2] AS code, fields[3] AS description,
       try_cast(fields[4] AS DECIMAL(19, 2)) AS amount, fields[5] = 'true' AS active,
       try_cast(fields[6] AS DATE) AS business_date,
       try_cast(fields[7] AS TIMESTAMPTZ) AS created_at, fields[8] AS note
FROM records
WHERE file_id IN (SELECT file_id FROM files WHERE len(lines) = declared_rows)
  AND file_id NOT IN (SELECT file_id FROM records WHERE len(fields) <> 8)
  AND file_id NOT IN (SELECT file_id FROM errors)
