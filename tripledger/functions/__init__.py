"""Column expressions for field parsing, trip business keys and KPI calculations."""
