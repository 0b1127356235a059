"""Tests for the tillbook library."""
