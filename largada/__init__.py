"""Road-race listings and results on Spark: extraction, loading, audits and analytics."""
