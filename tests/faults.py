"""Fault injection for failing a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest


@contextmanager
def stopping_at(
    owner: type, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Fail the nth call to a method, before or `after` it runs, and assert the block raises."""
    original_method = getattr(owner, method)
    call_counter = count(1)

    def inject_failure(*args):
        if next(call_counter) != call:
            return original_method(*args)
        if after:
            original_method(*args)
        raise OSError("planned stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned stop"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
