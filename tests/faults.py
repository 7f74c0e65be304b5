"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from contextlib import contextmanager
from itertools import count

import pytest

from cabcordon.storage import Storage


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at(owner, name, call=1, after=False):
    """Patch ``owner.<name>`` to raise ``InjectedFailure`` instead of, or just after, invocation number ``call``."""
    original = getattr(owner, name)
    call_counter = count(1)

    def failing_wrapper(*args, **kwargs):
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InjectedFailure

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, failing_wrapper)
        yield


def fail_before_commit(call=1):
    """Inject a failure after a snapshot is written but before its commit marker is created."""
    return stop_at(Storage, "touch", call)
