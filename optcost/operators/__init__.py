"""DataFrame operators: cleaning, deduplication, lookups, costing, catalogs and estimates."""
