"""Data quality audits of the raw source data, the staging tables and the star schema."""
