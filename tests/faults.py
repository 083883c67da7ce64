"""Fault injection at commit time, for verifying that a restarted job produces the same tables."""

from collections.abc import Callable

import pytest

from tillhouse.sources.folder import Folder

FAILURE_POINTS = ("before the commit", "after the commit")


def run_with_commit_failures(job: Callable[[], object], failure_point: str) -> int:
    """Retry a job to completion, failing its first commit to each table. Return the number of tables affected."""
    failed_paths = set()
    original_rename = Folder.rename

    def failing_rename(folder: Folder, source: str, target: str) -> None:
        is_first_commit = folder.path not in failed_paths
        if not is_first_commit or failure_point == FAILURE_POINTS[1]:
            original_rename(folder, source, target)
        if is_first_commit:
            failed_paths.add(folder.path)
            raise OSError("Stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "rename", failing_rename)
        while True:
            previous_failure_count = len(failed_paths)
            try:
                job()
            except Exception as error:
                assert "Stopped for the test" in str(error)
            if len(failed_paths) == previous_failure_count:
                return len(failed_paths)
