"""Relational operators built from DataFrame primitives: dense keys, constraint checks,
cascading deletes, key lookups and restartable table publishing."""
