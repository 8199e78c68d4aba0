"""Job compositions: enrichment, derivation, inference and batch jobs."""
