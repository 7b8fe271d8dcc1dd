"""Table I/O and storage layout."""
