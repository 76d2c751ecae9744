"""Demand, supply and service levels in each city."""
