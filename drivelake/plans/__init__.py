"""Table builders and analysis plans: DataFrames in, DataFrame out."""
