"""Models of clean trips. Each is fitted on aggregates that Spark computes in a single pass."""
