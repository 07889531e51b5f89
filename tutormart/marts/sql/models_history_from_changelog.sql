SELECT * EXCLUDE (updated_at, extracted_at), updated_at AS valid_from,
    lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
FROM (SELECT DISTINCT ON (id, updated_at) * FROM cleaned_models ORDER BY extracted_at)
