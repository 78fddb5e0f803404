"""DataFrame-to-DataFrame operators: cleaning, profiling, analytics, quality, joins."""
