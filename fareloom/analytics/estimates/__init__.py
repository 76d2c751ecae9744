"""Approximate metrics with bounded error, computed from small mergeable summaries."""
