"""Table-level operators over headline DataFrames."""
