"""Reading tables, files and databases, and publishing results."""
