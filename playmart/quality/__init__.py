"""Data quality checks for declared constraints and audits of delivered data."""
