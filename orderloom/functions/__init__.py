"""Column expressions for strings, numbers, dates and URLs in order data."""
