"""Fraud detection for accounts, trips and account networks."""
