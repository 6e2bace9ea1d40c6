"""Readers and writers for transactions, models, ring reports and the property graph."""
