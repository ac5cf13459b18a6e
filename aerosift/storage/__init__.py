"""Storage for intermediate results and state persisted between runs."""
