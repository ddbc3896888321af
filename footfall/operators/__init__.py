"""DataFrame-to-DataFrame operators: warehouse, tracker hits, enrichment, sessions, keyed tables, recommenders."""
