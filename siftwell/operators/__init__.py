"""DataFrame-in, DataFrame-out operators, independent of the storage layer."""
