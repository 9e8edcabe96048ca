"""Dataset definitions: each function turns input DataFrames into a result DataFrame."""
