"""DataFrame operators of the four workloads; each takes and returns DataFrames."""
