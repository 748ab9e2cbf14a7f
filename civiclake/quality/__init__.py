"""Data quality checks, audits and profiling for the feeds and all downstream layers."""
