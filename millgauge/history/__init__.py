"""Incremental table updates and change auditing for late-arriving and corrected exports."""
