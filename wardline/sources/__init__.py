"""Readers for raw extracts and stored tables, and writers for tables and reports."""
