"""Business rules and data quality reports for the source tables."""
