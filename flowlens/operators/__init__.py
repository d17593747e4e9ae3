"""General DataFrame operators: sized broadcasts, fallback lookups, grouped measures,
key profiles, connected components and approximate summaries."""
