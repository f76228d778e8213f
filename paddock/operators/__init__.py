"""Table operators: staging, dimensions, facts, reports, checks, reshaping, metrics."""
