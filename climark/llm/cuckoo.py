"""Cuckoo filter over 64-bit keys: compact, without misses, and keys can be removed again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
# Moves after which keys that still have no place go to a further table.
MOVES = 200


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


class CuckooFilter:
    """Tables of 16-bit marks; a key's mark lies in one of two buckets of some table.

    Keys must be inserted once and removed only after they were inserted.
    """

    def __init__(self, data: bytes | None = None):
        self.tables: list[np.ndarray] = []
        while data:
            size = int.from_bytes(data[:4], "little")
            self.tables.append(np.frombuffer(data[4 : 4 + 2 * SLOTS * size], np.uint16).reshape(size, SLOTS).copy())
            data = data[4 + 2 * SLOTS * size :]

    def to_bytes(self) -> bytes:
        return b"".join(len(t).to_bytes(4, "little") + t.tobytes() for t in self.tables)

    @staticmethod
    def _marks(keys: np.ndarray) -> np.ndarray:
        return (_mix(keys.view(np.uint64)) >> np.uint64(48)).astype(np.uint16) | np.uint16(1)

    @staticmethod
    def _home(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) & np.uint64(len(table) - 1)).astype(np.int64)

    @staticmethod
    def _other(bucket: np.ndarray, marks: np.ndarray, table: np.ndarray) -> np.ndarray:
        return bucket ^ (_mix(marks.astype(np.uint64)) & np.uint64(len(table) - 1)).astype(np.int64)

    def insert(self, keys: np.ndarray) -> None:
        marks = self._marks(keys)
        for table in self.tables[-1:]:
            keys, marks = self._fill(table, keys, marks)
        while len(keys):
            self.tables.append(np.zeros((1 << max(4, int(len(keys) * 1.4 / SLOTS).bit_length()), SLOTS), np.uint16))
            keys, marks = self._fill(self.tables[-1], keys, marks)

    def _fill(self, table: np.ndarray, keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place the keys; returns those for which the table has no room."""
        saved = table.copy()
        bucket, waiting = self._home(keys, table), marks
        for move in range(MOVES):
            if not len(waiting):
                return keys[:0], marks[:0]
            where, first = np.unique(bucket, return_index=True)  # one key for each bucket at a time
            later = np.ones(len(waiting), bool)
            later[first] = False
            slots = table[where] == 0
            free = slots.any(axis=1)
            slot = np.where(free, slots.argmax(axis=1), move % SLOTS)
            evicted = table[where, slot]
            table[where, slot] = waiting[first]
            where, evicted = where[~free], evicted[~free]
            bucket = np.concatenate((bucket[later], self._other(where, evicted, table)))
            waiting = np.concatenate((waiting[later], evicted))
        table[:] = saved
        return keys, marks

    def _find(self, table: np.ndarray, keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        home = self._home(keys, table)
        other = self._other(home, marks, table)
        at_home = (table[home] == marks[:, None]).any(axis=1)
        return at_home | (table[other] == marks[:, None]).any(axis=1), np.where(at_home, home, other)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, found = self._marks(keys), np.zeros(len(keys), bool)
        for table in self.tables:
            found |= self._find(table, keys, marks)[0]
        return found

    def remove(self, keys: np.ndarray) -> None:
        """Take keys out again.

        A mark that several tables hold may be another key's in some of them.  It stays: too many marks
        only let a few more keys pass, while a missing one would hide a key.
        """
        marks = self._marks(keys)
        held = [self._find(table, keys, marks)[0] for table in self.tables]
        certain = np.sum(held, axis=0) == 1
        for table, here in zip(self.tables, held):
            own, own_marks = keys[here & certain], marks[here & certain]
            while len(own):
                found, bucket = self._find(table, own, own_marks)
                own, own_marks, bucket = own[found], own_marks[found], bucket[found]
                where, first = np.unique(bucket, return_index=True)  # one key for each bucket at a time
                table[where, (table[where] == own_marks[first][:, None]).argmax(axis=1)] = 0
                later = np.ones(len(own), bool)
                later[first] = False
                own, own_marks = own[later], own_marks[later]
