"""Reports and analytics jobs, as functions from DataFrames to DataFrames."""
