"""Data profiling, quality checks and audits for the star schema and its source files."""
