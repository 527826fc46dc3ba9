"""I/O for input tables, export files, stored tables, models and scratch space."""
