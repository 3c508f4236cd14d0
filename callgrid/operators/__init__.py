"""DataFrame-to-DataFrame operators: cleaning, joins, aggregates, rankings."""
