"""Readers and writers: table scans, JDBC, SQL extracts and the delimited sink."""
