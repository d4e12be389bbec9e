"""Reports and models built on stored historical data."""
