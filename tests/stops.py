"""Fault injection helpers that simulate an application crash just before a commit."""

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from tillworth.sources import files


class Stopped(Exception):
    """A failure injected by a test."""


def crash_before_commit(
    table_name: str, job: Callable[[], object], commits_allowed: int = 0
) -> None:
    """Run the job and crash it between a write and its commit, after `commits_allowed` commits to the table."""
    create_text = files.create_text
    remaining_commits = iter(range(commits_allowed))

    def create_or_crash(spark, path, text):
        if f"/{table_name}/commits/" in path and next(remaining_commits, None) is None:
            raise Stopped("stopped on purpose")
        create_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "create_text", create_or_crash)
        with pytest.raises(
            (Stopped, StreamingQueryException), match="stopped on purpose"
        ):
            job()
