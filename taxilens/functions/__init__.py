"""Column-level helpers: native expressions, no Python per row."""
