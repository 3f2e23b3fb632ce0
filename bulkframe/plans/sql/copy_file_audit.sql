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
misshapen AS (
    SELECT file_id, min(record_no) AS first_bad_record FROM records
    WHERE len(fields) <> 8 GROUP BY file_id
)
SELECT file_id, deliveries, declared_rows, len(lines) AS parsed_rows, first_bad_record,
       CASE WHEN lines IS NULL THEN 'malformed'
            WHEN first_bad_record IS NOT NULL THEN 'wrong_field_count'
            WHEN len(lines) <> declared_rows THEN 'count_mismatch'
            ELSE 'ok' END AS verdict
FROM files LEFT JOIN misshapen USING (file_id)
