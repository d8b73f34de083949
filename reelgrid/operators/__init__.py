"""DataFrame operators: statistics, document rules, split, joins, factor scoring, top-k, ALS."""
