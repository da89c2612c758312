"""Generic warehouse operators: each is a function of DataFrames and rule data."""
