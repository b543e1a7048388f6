"""Column expressions for timestamp and price parsing, date arithmetic, labels and aggregations."""
