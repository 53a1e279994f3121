"""Premium income analysis: premium lines, monthly series, and price adjustment impact."""
