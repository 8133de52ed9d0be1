"""Cross-source audits: feed completeness checks and reconciliation of exports and feeds."""
