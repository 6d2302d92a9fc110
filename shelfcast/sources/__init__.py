"""Data sources and sinks: raw tables, CSV deliveries, materialized tables and submissions."""
