SELECT i AS row_index,
       printf('00000000-005e-ed14-%04x-%012x', (i + 1) >> 48, (i + 1) % 281474976710656) AS id,
       printf('BENCH-%08d', i) AS code,
       'deterministic benchmark row ' || i AS description,
       (i * 104729 % 100000000 * 0.01)::DECIMAL(19, 2) AS amount,
       i % 2 = 0 AS active,
       DATE '2024-01-01' + (i % 3650)::INTEGER AS business_date,
       TIMESTAMPTZ '2024-01-01 00:00:00+00' + to_seconds(17 * i) AS created_at,
       CASE WHEN i % 7 <> 0 THEN 'nullable note ' || i END AS note
FROM (SELECT row_number() OVER () - 1 AS i FROM products)
