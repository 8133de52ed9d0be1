"""Plain Python reference implementations that compute each job's expected output row by row and run by run."""

from orderloom.jobs import JOBS
from tests.brute_force import exports, json_orders, mixed, xml_orders

# Each function is named after a job and returns that job's expected output for a data directory.
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (exports, xml_orders, json_orders, mixed)
    for name in JOBS
    if hasattr(module, name)
}
