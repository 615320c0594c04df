"""Data quality audits of extract files, individual records and the loaded warehouse table."""
