WITH parts AS (
    SELECT *, shift_nanos // 1000000000 AS s, shift_nanos % 1000000000 AS n,
           abs(offset_seconds::BIGINT) AS o
    FROM inspection_feed
),
texts AS (
    SELECT *,
        CASE WHEN shift_nanos BETWEEN 0 AND 86399999999999 THEN regexp_replace(
            printf('%02d:%02d:%02d.%09d', s // 3600, s // 60 % 60, s % 60, n),
            '\.?0+$', '') END AS time_text,
        regexp_replace(strftime(local_at, '%Y-%m-%dT%H:%M:%S.%f'), '\.?0+$', '') AS local_text,
        CASE WHEN o = 0 THEN 'Z' WHEN o <= 64800 THEN if(offset_seconds < 0, '-', '+')
            || regexp_replace(printf('%02d:%02d:%02d', o // 3600, o // 60 % 60, o % 60), ':00$', '')
        END AS zone
    FROM parts
)
SELECT record_id, strftime(due_date, '%Y-%m-%d') AS date_text, time_text, local_text,
    time_text || zone AS offset_time_text, local_text || zone AS offset_text,
    regexp_replace(strftime(make_timestamp(epoch_us(checked_at)), '%Y-%m-%dT%H:%M:%S.%f'),
                   '\.000000$|000$', '') || 'Z' AS instant_text
FROM texts
