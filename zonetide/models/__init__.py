"""Statistics and clustering for DataFrames of numeric features."""
