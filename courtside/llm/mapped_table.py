"""Sorted tables of numbers in the shared folder, mapped into memory by the tasks that read them.

Rows are dealt over shards by the upper bits of their key. A shard is two files: its keys in
ascending order, and their records. Tasks write the shards side by side, each file under its
final name only once it is whole, so a repeated task does no harm. No shard passes through
the driver, and a lookup reads only the parts of the files that it touches.

Keys are unique 64-bit numbers that have to be spread evenly, as hashes are.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import run_path


def _mounted(path: str) -> str:
    """``path`` as every machine's own file system names it."""
    parts = urlsplit(path)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{path} cannot be mapped into memory: a folder mounted on all machines is needed")
    return parts.path


@dataclass(frozen=True)
class MappedTable:
    """A table of ``record`` values by key in ``folder``, cut into 2 ** ``bits`` shards."""

    folder: str
    record: np.dtype
    bits: int

    def _files(self, shard: int) -> tuple[Path, Path]:
        return Path(self.folder, f"{shard}.keys"), Path(self.folder, f"{shard}.records")

    def shards(self, keys: np.ndarray) -> np.ndarray:
        """The shard of each key."""
        return (keys >> np.uint64(64 - self.bits)).astype(np.int64)

    def deal(self, rows: DataFrame) -> DataFrame:
        """``rows`` with each shard in one task. Without a column ``shard`` they get one from their ``key``."""
        if "shard" not in rows.columns:
            rows = rows.withColumn("shard", F.shiftrightunsigned("key", 64 - self.bits))
        return rows.repartition(1 << self.bits, "shard")

    def write(self, rows: DataFrame) -> DataFrame:
        """``rows``, unchanged but for their order, each stored once it has been read from here.

        ``rows`` come from ``deal``, and have a bigint ``key`` and a column for each field of
        the record: a number, or an array of as many numbers as the field holds. The table is
        whole when the result has been read to its end.
        """
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            Path(self.folder).mkdir(parents=True, exist_ok=True)
            current, files, names = None, (), ()

            def finish() -> None:
                for file, name, final in zip(files, names, self._files(current) if files else ()):
                    file.close()
                    os.replace(name, final)

            for batch in batches:
                keys = batch.column("key").to_numpy().view(np.uint64)
                records = np.empty(len(keys), self.record)
                for field in self.record.names:
                    column = batch.column(field)
                    if self.record[field].shape:
                        column = column.flatten()
                    values = column.to_numpy(zero_copy_only=False)
                    records[field] = values.reshape(len(keys), *self.record[field].shape)
                shards = self.shards(keys)
                starts = np.flatnonzero(np.diff(shards, prepend=-1))
                for low, high in zip(starts, [*starts[1:], len(keys)]):
                    if shards[low] != current:
                        finish()
                        current = int(shards[low])
                        names = [f"{final}.{uuid.uuid4().hex}" for final in self._files(current)]
                        files = [open(name, "wb") for name in names]
                    files[0].write(keys[low:high].tobytes())
                    files[1].write(records[low:high].tobytes())
                yield batch
            finish()

        return rows.sortWithinPartitions("key").mapInArrow(run, rows.schema)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The record of each key; keys that the table lacks get zeros."""
        wanted, places = np.unique(keys, return_inverse=True)
        found = np.zeros(len(wanted), self.record)
        shards = self.shards(wanted)
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        for low, high in zip(starts, [*starts[1:], len(wanted)]):
            names = self._files(int(shards[low]))
            if names[0].exists():
                stored, records = np.memmap(names[0], np.uint64, "r"), np.memmap(names[1], self.record, "r")
                at = np.minimum(np.searchsorted(stored, wanted[low:high]), len(stored) - 1)
                found[low:high] = np.where(stored[at] == wanted[low:high], records[at], found[low:high])
        return found[places]

    def blocks(self, size: int) -> Iterator[np.ndarray]:
        """All records, at most ``size`` at a time."""
        waiting, count = [], 0
        for name in sorted(Path(self.folder).glob("*.records")):
            records = np.memmap(name, self.record, "r")
            while count + len(records) >= size:
                waiting.append(records[:size - count])
                yield np.concatenate(waiting)
                records, waiting, count = records[size - count:], [], 0
            if len(records):
                waiting.append(records)
                count += len(records)
        if waiting:
            yield np.concatenate(waiting)


def new_table(rows: DataFrame, name: str, fields: dict[str, object]) -> MappedTable:
    """An empty table in a new folder, with about as many shards as ``rows`` will have partitions."""
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return MappedTable(_mounted(run_path(spark, name)), np.dtype(list(fields.items())),
                       max(1, (partitions - 1).bit_length()))
