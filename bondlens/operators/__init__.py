"""DataFrame operators of the daily screen, each a pure function of DataFrames."""
