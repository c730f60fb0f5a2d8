"""Data quality for the bronze, silver and gold layers: findings, audits, profiling and reconciliation."""
