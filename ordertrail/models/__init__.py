"""Models trained on the exports. Predictive models train on data before a cutoff and are evaluated on data after it."""
