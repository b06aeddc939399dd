"""Reading input tables, and storing and publishing results."""
