"""Readers and writers for tables with explicit schemas, tab-separated text and versioned output."""
