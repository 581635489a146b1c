"""Reusable DataFrame operations: cleaning, joins, aggregates, layout, data rules and the versioned table."""
