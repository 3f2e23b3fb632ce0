WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
counted AS (
    SELECT doc_id, word, place, count(passage) OVER (PARTITION BY passage) > 1 AS repeated
    FROM windows
),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted
),
intervals AS (
    SELECT doc_id, {'start': min(place), 'stop': max(place) + 1} AS span
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS run
          FROM marked WHERE gone)
    GROUP BY doc_id, run
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
       coalesce((SELECT list(span ORDER BY span) FROM intervals i WHERE i.doc_id = t.doc_id), [])
           AS removed
FROM texts t LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
