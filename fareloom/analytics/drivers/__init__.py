"""Driver availability, earnings and retention reports."""
