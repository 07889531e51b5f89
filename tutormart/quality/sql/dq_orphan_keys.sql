SELECT relation, column_name, value AS orphan_value, count(*) AS row_count
FROM derived_values child
JOIN declared_references r USING (relation, column_name)
WHERE value IS NOT NULL AND NOT EXISTS (
    SELECT * FROM derived_values p
    WHERE p.relation = r.parent AND p.column_name = r.parent_column AND p.value = child.value
)
GROUP BY ALL
