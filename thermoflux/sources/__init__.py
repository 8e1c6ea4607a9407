"""Readers for the landed tables, raw CSV exports and device documents."""
