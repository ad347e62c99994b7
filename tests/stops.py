"""Inject a failure at a chosen commit to simulate a cluster crash."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from loadledger.sources.folders import HadoopFileSystem

INJECTED_FAILURE_MESSAGE = "made-up stop"


@contextmanager
def stop_at_commit(number, after=False):
    """Allow ``number`` table commits, then raise before each later commit, or just after it if ``after`` is set."""
    original_commit = HadoopFileSystem.create_atomically
    commit_counter = count()

    def commit_or_fail(fs, path, text):
        should_fail = next(commit_counter) >= number
        if after or not should_fail:
            original_commit(fs, path, text)
        if should_fail:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with patch.object(HadoopFileSystem, "create_atomically", commit_or_fail):
        yield
