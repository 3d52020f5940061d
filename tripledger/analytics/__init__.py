"""The six KPI marts and the dashboard analyses, derived from the trips table."""
