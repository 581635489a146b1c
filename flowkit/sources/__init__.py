"""Readers and writers: files with declared schemas, catalog tables, JDBC and message logs."""
