"""DataFrame operators: cleaning, keys, extraction, enrichment, reports, queries, audits."""
