"""Load source files into typed tables. Invalid records are quarantined and never fail the load."""
