WITH entries AS (
    SELECT file_id, unnest(results) AS r, generate_subscripts(results, 1)::INTEGER AS result_no
    FROM (SELECT file_id, json_extract(if(json_valid(content), content, '[]'), '$[*]') AS results
          FROM bench_files WHERE starts_with(profile, 'multi-schema'))
),
results AS (
    SELECT file_id, result_no, string_split(r ->> '$.benchmark', '.') AS pieces,
           r ->> '$.params.size' AS size_text, r ->> '$.params.cardinality' AS cardinality,
           try_cast(r ->> '$.primaryMetric.score' AS DOUBLE) AS score,
           nullif(try_cast(r ->> '$.primaryMetric.scoreError' AS DOUBLE), 'NaN') AS error,
           r ->> '$.primaryMetric.scoreUnit' AS unit,
           try_cast(r ->> '$.secondaryMetrics."gc.alloc.rate.norm".score' AS DOUBLE) AS bytes
    FROM entries
    QUALIFY bool_and(coalesce(
        json_type(r, '$.benchmark') = 'VARCHAR' AND len(pieces) > 1
        AND json_type(r, '$.primaryMetric.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false
    )) OVER (PARTITION BY file_id)
),
sides AS (
    SELECT *, coalesce(size_text, cardinality) AS size, coalesce(bytes, 0) AS allocated,
           CASE WHEN contains(pieces[-2], 'Insert') THEN 'insert'
                WHEN contains(pieces[-2], 'Lookup') THEN 'lookup'
                ELSE 'target-resolution' END AS operation,
           CASE WHEN contains(pieces[-2], 'Jpa') THEN 'spring-data-jpa'
                WHEN starts_with(pieces[-1], 'lowLevel') THEN 'pgjdbc'
                WHEN starts_with(pieces[-1], 'springDataJdbc') THEN 'spring-data-jdbc'
                ELSE 'core' END AS api,
           pieces[-1] IN ('defaultTarget', 'samePrebuiltTarget')
               OR contains(pieces[-1], 'DefaultTarget') AS is_default,
           CASE WHEN operation <> 'target-resolution'
                THEN try_cast(size AS DOUBLE) * 1000 / nullif(score, 0) END AS speed
    FROM results
    QUALIFY row_number() OVER (
        PARTITION BY file_id, operation, api, size, is_default ORDER BY result_no) = 1
)
SELECT d.file_id, d.operation, d.api, d.size, d.unit,
       d.score AS default_score, d.error AS default_error,
       r.score AS runtime_score, r.error AS runtime_error,
       r.score - d.score AS delta, coalesce(delta * 100 / nullif(d.score, 0), 0) AS delta_percent,
       d.speed AS rows_per_second_default, r.speed AS rows_per_second_runtime,
       d.allocated AS default_bytes_per_op, r.allocated AS runtime_bytes_per_op,
       r.allocated - d.allocated AS allocation_delta_bytes
FROM sides d JOIN sides r USING (file_id, operation, api)
WHERE d.size IS NOT DISTINCT FROM r.size AND d.is_default AND NOT r.is_default
