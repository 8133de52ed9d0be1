"""Readers for landed order data: tables, CSV exports, workbooks, and the XML and JSON feeds."""
