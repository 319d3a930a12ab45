"""DataFrame-to-DataFrame analytics, one module per area."""
