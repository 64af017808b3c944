"""DataFrame operators: ordered primitives, point series, band series and pruning."""
