"""Table definitions: column types, keys, constraints, defaults and relationships."""
