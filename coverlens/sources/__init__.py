"""Read raw data and publish results."""
