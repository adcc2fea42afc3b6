"""Analytical reports on production runs and downtime events."""
