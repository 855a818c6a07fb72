"""Readers: project tables, sales sheet lines, variant call file lines and JSON Lines."""
