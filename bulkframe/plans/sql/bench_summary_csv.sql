WITH entries AS (
    SELECT file_id, unnest(results) AS r, generate_subscripts(results, 1)::INTEGER AS result_no
    FROM (SELECT file_id, json_extract(if(json_valid(content), content, '[]'), '$[*]') AS results
          FROM bench_files)
),
results AS (
    SELECT file_id, result_no, string_split(r ->> '$.benchmark', '.') AS pieces,
           r ->> '$.params.size' AS size_text, r ->> '$.params.batchSize' AS batch_text,
           try_cast(r ->> '$.primaryMetric.score' AS DOUBLE) AS score,
           nullif(try_cast(r ->> '$.primaryMetric.scoreError' AS DOUBLE), 'NaN') AS error,
           r ->> '$.primaryMetric.scoreUnit' AS unit,
           try_cast(r ->> '$.secondaryMetrics."gc.alloc.rate.norm".score' AS DOUBLE) AS bytes
    FROM entries
    QUALIFY bool_and(coalesce(
        json_type(r, '$.benchmark') = 'VARCHAR' AND len(pieces) > 1
        AND json_type(r, '$.primaryMetric.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false
    )) OVER (PARTITION BY file_id)
)
SELECT file_id, result_no, pieces[-2] || '.' || pieces[-1] AS benchmark,
       try_cast(regexp_extract(size_text, '^[+-]?[0-9]+$') AS BIGINT) AS size,
       try_cast(regexp_extract(batch_text, '^[+-]?[0-9]+$') AS BIGINT) AS batch_size,
       score AS ms_per_op, error, size * 1e3 / nullif(score, 0) AS rows_per_second,
       bytes AS bytes_per_op
FROM results
