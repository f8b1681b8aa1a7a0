"""Helpers for injecting faults into a job and checking which files it modified."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tillhouse.sources.files import Folder


@contextmanager
def crash_at(
    target: object, name: str, when: Callable[..., bool] | None = None
) -> Iterator[None]:
    """Patch `target.name` to raise an error and assert that the block fails with it.

    If `when` is given, only calls whose positional arguments satisfy that predicate fail.
    """
    original = getattr(target, name)

    def inject_fault(*args, **kwargs):
        if when is None or when(*args):
            raise RuntimeError("planned crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(target, name, inject_fault)
        yield


def data_files(folder: Folder) -> dict[str, int]:
    """Map the relative path of each Parquet file under `folder` to its mtime in nanoseconds."""
    files = Path(folder.path).rglob("*.parquet")
    return {
        str(file.relative_to(folder.path)): file.stat().st_mtime_ns for file in files
    }
