"""Fault injection: fail a job after a table's files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from headway.sources.files import Folder


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Inject a failure just before commit ``number`` (1-based) and assert the block raises it."""
    commit_counter = count(1)
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> bool:
        if next(commit_counter) == number:
            raise RuntimeError("stopped by the test")
        return original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield
