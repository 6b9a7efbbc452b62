"""Dashboard tables. Each pre-aggregates the records to counts and derives its metrics from them."""
