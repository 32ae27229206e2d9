"""Readers for tables, source files, paginated API responses and bulk exports."""
