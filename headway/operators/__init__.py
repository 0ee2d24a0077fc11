"""DataFrame-in, DataFrame-out operators of the study."""
