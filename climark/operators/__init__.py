"""DataFrame operators: cleaning, summaries, dashboard aggregates, quality, geography."""
