SELECT * FROM models_snapshot
