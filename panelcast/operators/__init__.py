"""DataFrame operators: versions, dense keys, panels, splits, metrics and profiling."""
