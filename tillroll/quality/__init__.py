"""Data quality checks and profiling. These report problems without modifying the data."""
