"""I/O for source tables, CSV deliveries, the warehouse and scratch space."""
