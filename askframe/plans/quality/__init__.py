"""Data profiling and integrity checks for the tables in a data directory."""
