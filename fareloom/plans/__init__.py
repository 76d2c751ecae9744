"""Logical plans for the warehouse's fifteen relations, organized by layer.

Staging and intermediate relations are written in Spark SQL because catalog views require SQL text;
the same SQL also builds the DataFrame. The marts are persisted tables and use the DataFrame API.
"""
