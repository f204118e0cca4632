"""Models that are trained on transactions and persisted for scoring in later runs."""
