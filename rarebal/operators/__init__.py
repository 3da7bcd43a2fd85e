"""DataFrame operators: profiling, cleaning, rebalancing, splits, dedup, validation, joins, encoding,
classifiers and PCA."""
