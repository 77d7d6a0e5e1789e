"""Checks that exports contain the expected data."""
