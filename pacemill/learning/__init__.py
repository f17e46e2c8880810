"""Machine learning models for imputing and sanity-checking activity data."""
