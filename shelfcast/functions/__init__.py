"""Column expressions for day labels, calendar fields, CSV parsing and error metrics."""
