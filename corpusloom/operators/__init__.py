"""DataFrame operators of corpus preparation; each takes and returns DataFrames."""
