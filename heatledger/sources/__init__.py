"""Readers and writers for inspection tables, exports, report folders and stored results."""
