"""Parse and repair manually maintained workbooks, whose sheets are sequences of day or week blocks."""
