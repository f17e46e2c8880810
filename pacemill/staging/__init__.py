"""Parse raw JSON rows into typed, deduplicated data points, and validate the results."""
