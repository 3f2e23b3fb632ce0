SELECT doc_id, text, lang, source, n_chars, 1 + strlen(array_to_string(
    list_transform([doc_id::VARCHAR, text, lang, source, n_chars::VARCHAR], lambda v: CASE
        WHEN v IS NULL THEN '\N'
        WHEN v IN ('', '\.') OR regexp_matches(v, '\\N|[,"\r\n]')
            THEN '"' || replace(v, '"', '""') || '"'
        ELSE v END), ',')) AS record_bytes
FROM documents
