"""Pre-aggregated tables that dashboards query instead of the funnel table."""
