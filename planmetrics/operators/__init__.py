"""Table operations: filters, grouped measures, indicators, breakdowns, quality checks, networks, state and models."""
