"""DataFrame operators: records, parsing and flattening, quality checks, ordering and identity."""
