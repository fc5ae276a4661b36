"""Short-term rental analytics: price drivers, superhost comparisons and booking demand."""
