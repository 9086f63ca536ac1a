"""DataFrame transformations: sales reports, ranking, chunking, bulk loads,
schema-migration rules, enrichment, cleaning and input balancing."""
