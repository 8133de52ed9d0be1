-- The costing of the lines that are not settled.
SELECT * EXCLUDE (settled) FROM {{report_lines}} WHERE NOT settled
