"""Storage I/O: input tables, CSV files, warehouse tables and scratch space."""
