"""I/O for input tables, HTML, CSV, stored tables and scratch space."""
