"""Football data pipelines, implemented as functions that take DataFrames and output directories."""
