"""DataFrame-to-DataFrame building blocks: metrics, reports, checks, joins, versions, models."""
