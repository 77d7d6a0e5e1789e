"""Ingest raw feeds into tables and keep those tables up to date."""
