"""Fault injection for simulating a process crash at a chosen step of a job."""

from __future__ import annotations

import itertools
from contextlib import contextmanager

import pytest


@contextmanager
def crash(owner, method: str, call: int = 1):
    """Inject an error on the `call`-th call to `owner.method` and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise OSError("planned crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield
