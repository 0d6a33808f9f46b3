"""Readers and writers: declared-schema sources, stored stages and records."""
