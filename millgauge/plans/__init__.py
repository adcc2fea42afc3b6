"""The batch pipeline: CSV delivery, raw tables, staging views, star schema and export."""
