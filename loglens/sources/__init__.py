"""Readers: tables, text files, message logs, collector landings, JDBC."""
