"""Generic DataFrame transformations with no insurance-specific logic."""
