"""Sequences, external sorting and priority queues that spill to disk when they exceed memory.

Spill files belong to a single task attempt and are never read by another.
"""

from __future__ import annotations

import gc
import heapq
import pickle
import uuid
import weakref
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched, chain, islice

from pagejury.sources.files import resolve_filesystem

# Number of sorted runs merged at a time. Each file block holds 1 / FAN_IN of the capacity.
FAN_IN = 64


@contextmanager
def without_cycle_collection() -> Iterator[None]:
    """Pause the cyclic garbage collector to avoid scanning tuples that never form cycles."""
    was_enabled = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_enabled:
            gc.enable()


@dataclass(frozen=True)
class SpillContext:
    """Each structure holds about ``capacity`` items in memory and spills the rest to ``folder``."""

    folder: str
    capacity: int

    def tape[T](self, items: Iterable[T]) -> list[T] | SpillFile[T]:
        """Materialize the items for repeated forward or reverse iteration, spilling if needed."""
        items = iter(items)
        buffer = list(islice(items, self.capacity))
        return (
            buffer
            if len(buffer) < self.capacity
            else SpillFile(self, chain(buffer, items))
        )

    def sort[T](self, items: Iterable[T]) -> Iterator[T]:
        """Return the items in ascending order, using an external merge sort."""
        items, runs = iter(items), []
        while len(run := sorted(islice(items, self.capacity))) == self.capacity:
            runs.append(SpillFile(self, run))
        while len(runs) > FAN_IN:
            runs = [
                SpillFile(self, heapq.merge(*batch)) for batch in batched(runs, FAN_IN)
            ]
        return heapq.merge(*runs, run)


class SpillFile[T]:
    """A sequence backed by a temporary file, deleted when this object is garbage collected."""

    def __init__(self, spill: SpillContext, items: Iterable[T]) -> None:
        self._system, self._path = resolve_filesystem(
            f"{spill.folder}/{uuid.uuid4().hex}"
        )
        self._blocks = []
        with self._system.open_output_stream(self._path) as file:
            weakref.finalize(self, self._system.delete_file, self._path)
            for block in batched(items, max(1, spill.capacity // FAN_IN)):
                self._blocks.append((file.tell(), file.write(pickle.dumps(block))))

    def __iter__(self) -> Iterator[T]:
        return chain.from_iterable(self._read(self._blocks))

    def __reversed__(self) -> Iterator[T]:
        return chain.from_iterable(map(reversed, self._read(reversed(self._blocks))))

    def _read(self, blocks: Iterable[tuple[int, int]]) -> Iterator[tuple[T, ...]]:
        with self._system.open_input_file(self._path) as file:
            for offset, length in blocks:
                yield pickle.loads(file.read_at(length, offset))


class DiskQueue:
    """A disk-backed priority queue of tuples. The smallest item is ``heap[0]``.

    A full heap is spilled as a sorted run, and only the head of the run stays in the heap.
    """

    def __init__(self, spill: SpillContext) -> None:
        self.heap: list[tuple] = []
        self._spill = spill
        self._run_behind: dict[int, Iterator[tuple]] = {}

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) - len(self._run_behind) > self._spill.capacity:
            self._write_run()

    def pop(self) -> tuple:
        item = heapq.heappop(self.heap)
        if run := self._run_behind.pop(id(item), None):
            self._advance(run)
        return item

    def _write_run(self) -> None:
        runs_to_merge = []
        if len(self._run_behind) >= FAN_IN:
            runs_to_merge, self._run_behind = list(self._run_behind.values()), {}
        self.heap.sort()
        items_to_spill = [
            item for item in self.heap if id(item) not in self._run_behind
        ]
        self.heap[:] = [item for item in self.heap if id(item) in self._run_behind]
        self._advance(
            iter(SpillFile(self._spill, heapq.merge(items_to_spill, *runs_to_merge)))
        )

    def _advance(self, run: Iterator[tuple]) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self.heap, head)
            self._run_behind[id(head)] = run
