"""Statistical models fitted to bar data, as opposed to rule-based metrics."""
