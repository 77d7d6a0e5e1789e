"""Readers and sinks: input tables, stored result tables, export files and their archives."""
