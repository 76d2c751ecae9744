"""Rider acquisition, retention, churn and lifetime value analytics."""
