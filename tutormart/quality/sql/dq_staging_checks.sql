SELECT * FROM derived_checks WHERE starts_with(relation, 'stg_')
