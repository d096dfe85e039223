"""A durable, append-only log of small records."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator

from pyspark.sql import SparkSession

from tallymill.filesystem import HadoopPath


class Journal:
    """A log of numbered JSON files in one folder. Supports a single writer and concurrent readers.

    Entry numbers are contiguous, so binary search finds the last one without listing the folder.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._known_length = 0

    def __len__(self) -> int:
        step = 1
        while self._entry(self._known_length + step - 1).exists():
            self._known_length += step
            step *= 2
        search_range = range(self._known_length, self._known_length + step - 1)
        self._known_length += bisect_left(
            search_range, True, key=lambda i: not self._entry(i).exists()
        )
        return self._known_length

    def __iter__(self) -> Iterator[dict]:
        return (self._read(index) for index in range(len(self)))

    def last(self) -> dict:
        """Return the latest record, or an empty dict if the journal is empty."""
        length = len(self)
        return self._read(length - 1) if length else {}

    def append(self, **record: object) -> None:
        self._entry(len(self)).create_text(json.dumps(record))

    def _read(self, index: int) -> dict:
        return json.loads(self._entry(index).read_text())

    def _entry(self, index: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._path}/{index:010d}.json")
