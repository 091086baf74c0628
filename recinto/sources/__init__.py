"""Readers and writers: record tables, CSV payloads, landing files, catalog and JDBC tables."""
