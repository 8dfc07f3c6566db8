"""End-to-end jobs that chain the operators: the full load, the purchase
and sales cycles, and the report run."""
