"""End-to-end jobs: each takes ``(spark, root)``, reads the input tables under ``root``,
runs the operators and returns a DataFrame (writing jobs return what they wrote)."""
