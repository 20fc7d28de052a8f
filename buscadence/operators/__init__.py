"""General-purpose DataFrame operators that give exact results on data with skewed keys."""
