"""DataFrame-to-DataFrame operators: grouping, reports, catalogue numbers, statistics."""
