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
)
SELECT file_id, record_no, fields[1] AS id, fields[2] AS code, fields[3] AS description,
       fields[4] AS amount, fields[5] AS active, fields[6] AS business_date,
       fields[7] AS created_at, fields[8] AS note
FROM records
WHERE file_id IN (SELECT file_id FROM files WHERE len(lines) = declared_rows)
  AND file_id NOT IN (SELECT file_id FROM records WHERE len(fields) <> 8)
