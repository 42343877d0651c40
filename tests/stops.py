"""Fault injection helpers that simulate a job crashing at a chosen call."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from unittest.mock import patch

from ordertrail.storage import Storage


class InjectedFailure(Exception):
    pass


def fail_on_call(
    target: object, name: str, predicate: Callable[..., bool] = lambda *_: True
) -> AbstractContextManager:
    """Patch `target.name` to raise `InjectedFailure` when its positional arguments satisfy `predicate`."""
    original = getattr(target, name)

    def wrapper(*args, **kwargs):
        if predicate(*args):
            raise InjectedFailure(name)
        return original(*args, **kwargs)

    return patch.object(target, name, wrapper)


def fail_before_publish(path_fragment: str) -> AbstractContextManager:
    """Patch `Storage.move` to fail just before publishing a file or directory whose path contains `path_fragment`."""
    return fail_on_call(
        Storage, "move", lambda _, source, target: path_fragment in target
    )
