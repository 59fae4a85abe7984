"""Commit log for atomic writes to Parquet folders.

Spark moves output files into place one by one and deletes a folder before overwriting it, so a failure can leave
partial output or no data at all. Here each write goes to folders named by its write number, and is committed only
once an empty marker file exists, which is created atomically on both HDFS and object stores. A table supports one
writer at a time; a write that detects a concurrent one fails rather than overwrite its changes.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from newsgraph.sources.filesystem import Folder

WRITE_NO = "write_no"
WRITE_GLOB = f"{WRITE_NO}=*"


class ConcurrentWriteError(RuntimeError):
    """Raised when a write conflicts with a concurrent write and is not committed. The job can be retried."""


@dataclass
class Snapshot:
    """The committed state of a table: writes ``first`` through ``last``, excluding ``abandoned`` ones.

    ``batch_id`` is the last committed micro-batch. For multi-folder tables, ``folders`` maps each to its live writes.
    """

    first: int = 0
    last: int = -1
    abandoned: list[int] = field(default_factory=list)
    folders: dict[str, list[int]] = field(default_factory=dict)
    batch_id: int = -1

    def writes(self) -> list[int]:
        """Return the committed write numbers in this snapshot."""
        return [
            write_no
            for write_no in range(self.first, self.last + 1)
            if write_no not in self.abandoned
        ]


def write_number(path: str) -> int:
    """Parse the write number from a folder path."""
    return int(path.rpartition(f"{WRITE_NO}=")[2])


class CommitLog:
    """The commit markers of one table, stored in a folder that Spark's readers ignore.

    Write numbers are contiguous, so the latest is found by exponential search without listing the growing folder.
    """

    def __init__(self, root: Folder):
        self._folder = root.child("_commits")

    def _is(self, state: str, write_no: int) -> bool:
        return self._folder.has(f"{write_no:010d}.{state}")

    def _next_number(self) -> int:
        upper_bound = 1
        while self._is("begun", upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1),
            True,
            upper_bound // 2,
            key=lambda write_no: not self._is("begun", write_no),
        )

    def _snapshot_before(self, write_no: int) -> Snapshot:
        last_committed = next(
            (
                earlier_no
                for earlier_no in reversed(range(write_no))
                if self._is("done", earlier_no)
            ),
            None,
        )
        return (
            Snapshot()
            if last_committed is None
            else Snapshot(
                **json.loads(self._folder.read_file(f"{last_committed:010d}.json"))
            )
        )

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        return self._snapshot_before(self._next_number())

    def has_stored(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch is a replay of one that is already committed."""
        return batch_id is not None and batch_id <= self.snapshot().batch_id

    @contextmanager
    def commit(
        self, replaces_all: bool = False, batch_id: int | None = None
    ) -> Iterator[Snapshot]:
        """Yield a new snapshot with the next write number reserved as ``last``, and commit it if the block succeeds."""
        write_no = self._next_number()
        snapshot = self._snapshot_before(write_no)
        uncommitted_writes = range(snapshot.last + 1, write_no)
        snapshot.first, snapshot.last = (
            write_no if replaces_all else snapshot.first
        ), write_no
        snapshot.abandoned += uncommitted_writes
        if batch_id is not None:
            snapshot.batch_id = batch_id
        self._folder.create_file(f"{write_no:010d}.begun")
        yield snapshot
        if self._is("begun", write_no + 1) or any(
            self._is("done", earlier_no) for earlier_no in uncommitted_writes
        ):
            raise ConcurrentWriteError(
                f"another job has written to {self._folder.uri} since write {write_no} began"
            )
        self._folder.create_file(f"{write_no:010d}.json", json.dumps(asdict(snapshot)))
        self._folder.create_file(f"{write_no:010d}.done")
