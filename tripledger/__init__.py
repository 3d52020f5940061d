"""Spark ETL jobs that build dashboard tables from a public taxi trip feed."""
