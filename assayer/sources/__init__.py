"""I/O for input tables, versioned tables, key-partitioned directories and the history service."""
