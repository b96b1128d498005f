"""Column expressions for hashtag extraction, timestamp arithmetic and aggregates with tie-breaking."""
