"""Readers: record tables, raw feed folders, XML folders and JDBC."""
