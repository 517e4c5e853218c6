"""Readers, writers and clients for external systems."""
