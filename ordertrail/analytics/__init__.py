"""Reports on browsing, ordering, customers and shops."""
