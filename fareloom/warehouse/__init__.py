"""Catalog publishing, scheduled runs and maintenance for the warehouse."""
