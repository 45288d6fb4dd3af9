"""DataFrame-in, DataFrame-out operators of the order warehouse."""
