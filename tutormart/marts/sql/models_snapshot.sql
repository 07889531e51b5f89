SELECT s.id, s.version_no, m.model_sk, m.provider, m.is_active, m.updated_at, m.prompt_price_per_1k,
    m.completion_price_per_1k, s.clock AS valid_from,
    (SELECT min(later.clock) FROM model_states later
        WHERE later.id = s.id AND later.step > s.step AND later.change_type IS NOT NULL) AS valid_to
FROM model_states s
JOIN cleaned_models m USING (id, extracted_at)
WHERE s.change_type IS NOT NULL
UNION ALL
VALUES ('unknown_model', 1, md5('unknown_model'), 'unknown_provider', false, TIMESTAMP '1900-01-01',
    0.0, 0.0, TIMESTAMP '1900-01-01', NULL::TIMESTAMP)
