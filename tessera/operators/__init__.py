"""Jobs over DataFrames, grouped by subject."""
