"""Reusable column expressions (names, dates, rounding, JSON payloads)."""
