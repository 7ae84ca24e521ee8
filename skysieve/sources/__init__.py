"""Readers and writers: landed tables, raw element files, CSV exports and models."""
