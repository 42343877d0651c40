"""Table maintenance for late-arriving data, corrections and name changes."""
