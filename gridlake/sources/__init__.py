"""Readers and writers for the raw lake tables and derived outputs."""
