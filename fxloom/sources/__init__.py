"""Readers and writers for the rate tables, the snapshot topic and landed responses."""
