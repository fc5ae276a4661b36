"""Statistics built on aggregates that support map-side partial aggregation."""
