"""Readers, writers, declared schemas and the shared work folder."""
