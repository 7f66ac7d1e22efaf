"""Fault injection to simulate a node failure at a given commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from snapflow.sources.manifests import Manifests


@contextmanager
def crash_at_commit(number: int, once_published: bool = False) -> Iterator[None]:
    """Inject a crash after commit `number` writes its data, and assert that the block raises.

    The crash occurs before the manifest is published, or after it if `once_published` is set.
    """
    original_publish = Manifests.publish

    def publish_with_failure(manifests: Manifests, commit: int, content: dict) -> None:
        if commit != number or once_published:
            original_publish(manifests, commit, content)
        if commit == number:
            raise OSError("staged crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(Manifests, "publish", publish_with_failure)
        yield
