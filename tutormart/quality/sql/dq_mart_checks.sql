SELECT * FROM derived_checks WHERE NOT starts_with(relation, 'stg_')
