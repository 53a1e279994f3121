"""Reporting marts: joined, aggregated and pseudonymised tables built from the raw records."""
