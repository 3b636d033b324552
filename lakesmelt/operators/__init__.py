"""Operators for the pipeline layers and their reports. Most take DataFrames and return a DataFrame."""
