"""Core transformations that take and return DataFrames."""
