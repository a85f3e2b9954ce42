"""DataFrame-to-DataFrame operators: cleaning, summaries, warehouse, search, quality, estimates."""
