"""Datasets for the dashboard pages."""
