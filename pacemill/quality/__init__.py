"""Data quality: blocking audits, per-subject quality gates and non-blocking monitoring."""
