"""DataFrame-to-DataFrame operators: preparation, quality checks, enrichment,
aggregation, profiling and report tables."""
