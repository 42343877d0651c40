"""Data quality checks on the exports, including rows that loads would silently drop or duplicate."""
