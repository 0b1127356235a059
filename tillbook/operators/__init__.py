"""Shared DataFrame operators, all robust to heavy key skew."""
