"""Storage layer: catalog tables, monthly partitions, streaming tables and scratch space."""
