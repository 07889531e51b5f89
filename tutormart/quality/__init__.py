"""Data quality: declarative checks with warn/error thresholds, freshness and failure details."""
