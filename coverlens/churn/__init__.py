"""Data preparation and models for predicting and explaining churn from the contract export."""
