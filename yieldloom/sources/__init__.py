"""Readers and writers for input directories, stored tables, the asset registry and scratch space."""
