"""Statistical models of quoting behaviour, trained and applied with Spark aggregations."""
