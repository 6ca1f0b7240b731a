"""DataFrame operators: filters, windows, rankings, visitors, sequences, joins, lateness."""
