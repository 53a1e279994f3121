"""Premium forecasting and contract churn analysis for a health insurer, on Apache Spark."""

__version__ = "0.1.0"
