"""DataFrame-in, DataFrame-out operators of the readings analytics."""
