"""Histogram sort: deal rows into shards of nearly equal size, ordered by a key.

Instead of sampling keys, candidate boundaries are probed: every pass counts the exact
bytes below each probe over all partitions, and the probes close in on a boundary until
it is within tolerance. The rows themselves move once, after the boundaries are known.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bytes_between(rows: DataFrame, key: str, size: str, probes: np.ndarray) -> np.ndarray:
    """Bytes of the rows in each gap between sorted probes (below the first, ..., from the last on)."""

    def count(batches):
        total = np.zeros(len(probes) + 1, dtype=np.int64)
        for batch in batches:
            gap = np.searchsorted(probes, batch.column(0).to_numpy(zero_copy_only=False), side="right")
            np.add.at(total, gap, batch.column(1).to_numpy(zero_copy_only=False))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["gap", "bytes"])

    counted = (rows.select(key, size).mapInArrow(count, "gap long, bytes long")
               .groupBy("gap").agg(F.sum("bytes").alias("bytes")).toArrow())
    out = np.zeros(len(probes) + 1, dtype=np.int64)
    out[counted.column("gap").to_numpy()] = counted.column("bytes").to_numpy()
    return out


def find_splitters(rows: DataFrame, key: str, size: str, ranges: int, tolerance: int,
                   probes_each: int = 32) -> np.ndarray:
    """Keys that cut ``rows`` into ``ranges`` runs of equal bytes, each within ``tolerance`` bytes.

    A boundary that cannot come closer because one key holds more bytes than the
    tolerance is put at the nearer side of that key. The driver holds ``probes_each``
    numbers for each boundary, whatever the number of rows.
    """
    low, high, total = rows.agg(F.min(key), F.max(key), F.sum(size)).first()
    if low is None or ranges < 2:
        return np.zeros(0, dtype=np.int64)
    total = int(total)
    targets = [total * i // ranges for i in range(1, ranges)]
    lower = [(int(low), 0)] * len(targets)
    upper = [(int(high) + 1, total)] * len(targets)

    def unsettled(i: int) -> bool:
        closest = min(abs(lower[i][1] - targets[i]), abs(upper[i][1] - targets[i]))
        return closest > tolerance and upper[i][0] - lower[i][0] > 1

    while open_ends := [i for i in range(len(targets)) if unsettled(i)]:
        probes = set()
        for a, b in {(lower[i][0], upper[i][0]) for i in open_ends}:
            sharing = sum(1 for i in open_ends if lower[i][0] == a)
            steps = probes_each * sharing
            probes.update(a + (b - a) * j // (steps + 1) for j in range(1, steps + 1))
            probes.add(a + (b - a) // 2)
        ordered = np.array(sorted(p for p in probes if p > low), dtype=np.int64)
        below = np.cumsum(_bytes_between(rows, key, size, ordered))[:-1]
        for i in open_ends:
            at = int(np.searchsorted(below, targets[i], side="right"))
            if at > 0 and ordered[at - 1] > lower[i][0]:
                lower[i] = (int(ordered[at - 1]), int(below[at - 1]))
            if at < len(ordered) and ordered[at] < upper[i][0]:
                upper[i] = (int(ordered[at]), int(below[at]))
    ends = [lo[0] if abs(lo[1] - t) <= abs(hi[1] - t) else hi[0] for lo, hi, t in zip(lower, upper, targets)]
    return np.array(ends, dtype=np.int64)


def histogram_sort(rows: DataFrame, key: str, size: str, shards: int, tolerance: float = 0.0005,
                   range_bytes: int = 256 << 20) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard, in key order).

    ``key`` and ``size`` are non-null long columns; ``rows`` is read several times, so
    pass a stored table. Shards hold equal bytes within ``tolerance`` of a shard. Each
    shard is dealt out as several key ranges of about ``range_bytes``, so no task holds
    a whole shard. Rows of equal key stay in one shard; an empty table stays empty.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    parts = max(1, -(-int(total) // (shards * range_bytes)))
    splitters = find_splitters(rows, key, size, shards * parts, int(total * tolerance / shards))

    def ranged(batches):
        for batch in batches:
            at = np.searchsorted(splitters, batch.column(key).to_numpy(zero_copy_only=False), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at.astype(np.int32))],
                                             [*batch.schema.names, "key_range"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    dealt = rows.mapInArrow(ranged, f"{fields}, key_range int")
    held = dealt.groupBy("key_range").count().toArrow()
    counts = np.zeros(shards * parts, dtype=np.int64)
    counts[held.column("key_range").to_numpy()] = held.column("count").to_numpy()
    by_shard = counts.reshape(shards, parts)
    before = (np.cumsum(by_shard, axis=1) - by_shard).ravel()
    starts = F.array(*[F.lit(int(n)) for n in before]) if len(before) <= 64 else None
    in_range = Window.partitionBy("key_range").orderBy(key)
    ranked = dealt.withColumn("slot", F.row_number().over(in_range).cast("long") - 1)
    if starts is None:
        offsets = rows.sparkSession.createDataFrame(
            pa.table({"key_range": pa.array(range(len(before)), pa.int32()), "range_start": before}))
        ranked = ranked.join(offsets, "key_range")
    else:
        ranked = ranked.withColumn("range_start", starts[F.col("key_range")].cast("long"))
    return (ranked.withColumn("slot", F.col("slot") + F.col("range_start"))
            .withColumn("shard", F.floor(F.col("key_range") / parts).cast("int"))
            .drop("key_range", "range_start"))
