"""Data quality tests for the star schema, and reports of the failing rows."""
