"""Column-level helpers: text splitting, rounding, value classes and INFO parsing."""
