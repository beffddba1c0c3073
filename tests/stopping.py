"""A simulated stop of a job, between writing its data and publishing it."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from screentide.sources.filesystem import Folder


@contextmanager
def stopped_at_change(number: int) -> Iterator[None]:
    """Inject a failure before the `number`-th commit across all tables and assert the block raises it."""
    original_publish = Folder.publish
    call_counter = count(1)

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(call_counter) == number:
            raise InterruptedError("simulated stop")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish", publish_or_fail):
        with pytest.raises(Exception, match="simulated stop"):
            yield
