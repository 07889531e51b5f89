SELECT * FROM cleaned_models WHERE extracted_at = (SELECT max(extracted_at) FROM raw_models)
UNION ALL
VALUES ('unknown_model', md5('unknown_model'), 'unknown_provider', false, TIMESTAMP '1900-01-01',
    0.0, 0.0, TIMESTAMP '1900-01-01 00:00:01')
