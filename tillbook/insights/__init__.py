"""Estimation, record linkage and machine learning models over the store tables."""
