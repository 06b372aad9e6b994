"""University records, exported by each department as JSON files."""
