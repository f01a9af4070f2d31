"""A commit log that tracks a table's active parts, and the compaction policy for small parts."""

import json
from bisect import bisect_left
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from jobtide.sources import storage

MAX_PARTS = 16


@dataclass(frozen=True)
class CommitLog:
    """A log of atomic, per-batch updates to a small state dictionary.

    Each commit is a numbered file containing a full state snapshot. The latest commit is found by
    binary search, which avoids directory listing and stays cheap as the history grows.
    """

    spark: SparkSession
    folder: str

    def state(self) -> dict | None:
        """Return the latest committed state, or ``None`` if the log is empty."""
        return self._newest()[1].get("state")

    def last_batch(self) -> str | None:
        """Return the ID of the last committed batch, if any."""
        return self._newest()[1].get("batch")

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return self.last_batch() == batch_id or storage.exists(
            self.spark, self._marker(batch_id)
        )

    def commit(
        self, batch_id: str, update_state: Callable[[dict | None], dict]
    ) -> None:
        """Commit ``update_state(state)``, calling it again with the latest state on a conflict."""
        while True:
            next_version, latest_commit = self._newest()
            if latest_commit:
                storage.remember(self.spark, self._marker(latest_commit["batch"]), "")
            state = update_state(latest_commit.get("state"))
            commit_json = json.dumps(
                {"batch": storage.validate_name(batch_id), "state": state}
            )
            if (
                storage.remember(self.spark, self._note(next_version), commit_json)
                == commit_json
            ):
                return

    def _newest(self) -> tuple[int, dict]:
        def is_missing(version: int) -> bool:
            return not storage.exists(self.spark, self._note(version))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        count = bisect_left(
            range(upper_bound), True, (upper_bound + 1) // 2, key=is_missing
        )
        if not count:
            return 0, {}
        return count, json.loads(
            storage.read_metadata(self.spark, self._note(count - 1))
        )

    def _note(self, version: int) -> str:
        return f"{self.folder}/commit-{version:012}"

    def _marker(self, batch_id: str) -> str:
        return f"{self.folder}/batch-{storage.validate_name(batch_id)}"


def select_parts_to_compact(
    parts: Sequence[str], get_size: Callable[[str], int], max_parts: int = MAX_PARTS
) -> Sequence[str]:
    """Return the suffix of ``parts`` (oldest first) to compact if there are over ``max_parts``.

    The suffix starts at the first part no larger than all later parts combined, falling back to
    the last two parts. This defers rewriting a large part until as much data has followed it.
    """
    if len(parts) <= max_parts:
        return []
    sizes = [get_size(part) for part in parts]
    candidate_starts = (
        i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
    )
    return parts[next(candidate_starts, -2) :]
