"""Readers and writers for table directories, JSON outboxes and store databases."""
