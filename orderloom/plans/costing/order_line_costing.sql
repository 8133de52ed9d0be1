-- The costing of the settled lines.
SELECT * EXCLUDE (settled) FROM {{report_lines}} WHERE settled
