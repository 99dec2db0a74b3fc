"""Readers and writers: landed tables, the spread lakes, CSV extracts, JDBC."""
