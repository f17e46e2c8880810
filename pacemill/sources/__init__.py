"""Data sources and sinks: input tables, payloads, the API and the warehouse."""
