"""Report transformations. Each takes DataFrames and returns a DataFrame; `queries` runs them on a data directory."""
