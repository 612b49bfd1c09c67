"""Sinks: exactly-once appends, atomic table replacement, keyed merges and JDBC."""
