"""Models trained on statuses: forecasts, spam scores, suggestions, clusters and embeddings."""
