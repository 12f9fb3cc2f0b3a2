"""Loading arriving files (CSV, JSON lines, Parquet) and reading or writing the layer tables."""
