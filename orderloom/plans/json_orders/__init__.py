"""Build order tables, blocks and key profiles from the JSON feed's list pages and order details."""
