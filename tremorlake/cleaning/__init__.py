"""Build the cleaned catalogue from raw reports: fill nulls, derive columns and validate values."""
