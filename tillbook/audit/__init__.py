"""Integrity checks over the store tables, and the jobs that act on their findings."""
