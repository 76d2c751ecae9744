"""Update stored tables incrementally on each load, without a full rebuild."""
