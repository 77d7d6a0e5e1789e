"""Fault injection helpers for crashing a job at a chosen step."""

from __future__ import annotations

from contextlib import AbstractContextManager
from fnmatch import fnmatchcase
from unittest import mock

from loadlens import storage


class PowerCut(RuntimeError):
    """Raised to simulate a job crash."""


def crash_at_rename(target_pattern: str, after: bool = False) -> AbstractContextManager:
    """Simulate a crash just before (or ``after``) a rename to a path matching ``target_pattern``."""
    original_rename = storage.rename

    def rename_or_crash(spark, path: str, new_path: str) -> None:
        should_crash = fnmatchcase(new_path, target_pattern)
        if after or not should_crash:
            original_rename(spark, path, new_path)
        if should_crash:
            raise PowerCut(new_path)

    return mock.patch.object(storage, "rename", rename_or_crash)
