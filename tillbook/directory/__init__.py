"""Stores, users and store access permissions."""
