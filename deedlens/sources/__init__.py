"""Readers and writers: extract files, the alias list, Parquet tables, the catalog and exports."""
