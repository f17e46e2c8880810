"""Lineage analysis on the dependency graph of SQL models."""
