"""Table-in, table-out operators of the outage domain."""
