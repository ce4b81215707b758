"""Readers and writers for plain files, uploaded order files, keyed tables and the model registry."""
