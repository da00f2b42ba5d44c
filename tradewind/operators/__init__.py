"""Row-level building blocks: staging models, rollups, joins for skewed keys, quality checks,
table profiles and exact percentiles."""
