"""Order analytics on Spark: typed extracts, exact row amounts, summaries, reports and streams."""
