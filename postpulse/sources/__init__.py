"""Sources: stored tables, feed envelopes, relayed lines, JDBC and file streams."""
