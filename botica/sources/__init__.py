"""Readers for the stored tables and the customer upload files."""
