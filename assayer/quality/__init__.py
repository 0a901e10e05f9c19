"""Data quality audits and profiling for the bronze, silver and gold layers."""
