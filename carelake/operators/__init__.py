"""DataFrame operators: the mart tables, reports, quality rules and analytics."""
