"""Column expressions for measures, date parts and parsing text into typed values."""
