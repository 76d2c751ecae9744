"""Reports built on the warehouse, grouped by the team that uses them."""
