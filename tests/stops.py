"""Fault injection helpers that simulate a crash at a given step of a job."""

from __future__ import annotations

from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate process termination."""


def crash_before(target: object, attribute: str):
    """Return a context manager that raises ``SimulatedCrash`` before ``target.attribute`` runs."""
    return patch.object(target, attribute, side_effect=SimulatedCrash)


def crash_after(target: object, attribute: str):
    """Return a context manager that raises ``SimulatedCrash`` after ``target.attribute`` runs."""
    original = getattr(target, attribute)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash

    return patch.object(target, attribute, call_then_crash)
