"""Jobs of (spark, data folder): statistics, loading and recommending."""
