"""Reports on payment reliability, outstanding balances and duplicate charges."""
