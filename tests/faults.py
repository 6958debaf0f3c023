"""Fault injection for failing a job at a chosen call."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping(target: object, name: str, *, afterwards: bool = False) -> Iterator[None]:
    """Patch ``target.name`` to raise and expect the block to fail. If ``afterwards`` is set, call the original first."""
    original = getattr(target, name)

    def inject_failure(*args: object, **kwargs: object) -> None:
        if afterwards:
            original(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(target, name, inject_failure)
        yield
