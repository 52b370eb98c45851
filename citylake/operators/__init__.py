"""DataFrame operators: zones, filters, scores, year rules and upserts."""
