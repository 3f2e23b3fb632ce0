SELECT record_id, '\x' || lower(hex(signature)) AS signature_text,
       CASE WHEN regexp_full_match(device, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN lower(device) END AS device_text,
       CASE WHEN stage IN ('READY', 'DONE') THEN stage END AS stage_text
FROM inspection_feed
