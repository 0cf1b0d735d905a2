"""Column expressions for dates, numbers and response bodies. All take column names."""
