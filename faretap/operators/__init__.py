"""DataFrame operators: deduplication, cleaning, attribution, reports, audits."""
