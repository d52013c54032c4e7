"""Fault injection for simulating a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Stopped(Exception):
    """A failure injected by a test."""


@contextmanager
def stopping(
    owner: object, name: str, at_call: int = 1, afterwards: bool = False
) -> Iterator[None]:
    """Patch a function to raise on call ``at_call``, before it runs or, if ``afterwards``, after."""
    original = getattr(owner, name)
    call_counter = count(1)

    def inject_fault(*args: object, **kwargs: object) -> object:
        if next(call_counter) != at_call:
            return original(*args, **kwargs)
        if afterwards:
            original(*args, **kwargs)
        raise Stopped(name)

    with patch.object(owner, name, inject_fault):
        yield
