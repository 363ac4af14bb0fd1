"""DataFrame operators over change logs: dedupe, admission rules, live rows,
weighted joins and approximate summaries."""
