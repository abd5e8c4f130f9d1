"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of fixed size. The distinct blocks are sorted, and each gets an
integer name. Adjacent pairs of names are sorted and named in turn, which halves the
names of a text each time, until one is left. Equal texts end with the same name and
different texts never do, because names are given out, not computed from the content.

A block that many texts share is sent on once for each task that meets it, not once for
each occurrence: a task gives its blocks references, and only these stay with the texts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.joins import join_counted
from plantledger.llm.words import slices
from plantledger.session import materialize

BLOCK_BYTES = 1024
#: A task forgets its references beyond so many; a unit that comes again then gets another one.
MOST_KNOWN = 1 << 15
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _first_number() -> int:
    """Where the numbers that this task gives out begin; no two tasks share one."""
    return TaskContext.get().partitionId() << 40


class _References:
    """References to the distinct units (blocks or pairs of names) of one task."""

    FIELDS = "row_key long, refs array<long>, first_ref long, fresh array<binary>"

    def __init__(self):
        self.known: dict[bytes, int] = {}
        self.next = _first_number()

    def columns(self, rows: list[list[bytes]]) -> list[pa.Array]:
        """For each row of units its references, and the units new to the task with the first reference of theirs."""
        refs, first, fresh = [], [], []
        for units in rows:
            if len(self.known) > MOST_KNOWN:
                self.known.clear()
            first.append(self.next)
            fresh.append([])
            for unit in units:
                if unit not in self.known:
                    self.known[unit] = self.next
                    self.next += 1
                    fresh[-1].append(unit)
            refs.append([self.known[unit] for unit in units])
        return [pa.array(refs, pa.list_(pa.int64())), pa.array(first, pa.int64()), pa.array(fresh, pa.list_(pa.binary()))]


def _cut_blocks(docs: DataFrame, size: int) -> DataFrame:
    """For each (``row_key``, ``id``, ``text``) the digest of the lower-cased text and references to its blocks.

    An empty text is one empty block.
    """

    def cut(batches):
        references = _References()
        for batch in batches:
            for part in slices(batch, "text"):
                lowered = [(raw or b"").translate(LOWER) for raw in part.column(2).cast(pa.large_binary()).to_pylist()]
                blocks = references.columns([[t[at:at + size] for at in range(0, len(t) or 1, size)] for t in lowered])
                digests = pa.array([hashlib.sha256(t).hexdigest() for t in lowered], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), *blocks, part.column(1), digests],
                                                 ["row_key", "refs", "first_ref", "fresh", "id", "text_sha256"])

    return docs.mapInArrow(cut, f"{_References.FIELDS}, id {docs.schema['id'].dataType.simpleString()}, text_sha256 string")


def _pair_names(named: DataFrame) -> DataFrame:
    """References to the adjacent pairs of each row's names; a last name without a partner is paired with -1."""

    def pair(batches):
        references = _References()
        for batch in batches:
            pairs = []
            for names in batch.column(1).to_pylist():
                packed = np.array(names + [-1] * (len(names) % 2), dtype=np.int64).tobytes()
                pairs.append([packed[at:at + 16] for at in range(0, len(packed), 16)])
            yield pa.RecordBatch.from_arrays([batch.column(0), *references.columns(pairs)],
                                             ["row_key", "refs", "first_ref", "fresh"])

    return named.select("row_key", "names").mapInArrow(pair, _References.FIELDS)


def _name(units: DataFrame) -> DataFrame:
    """(``row_key``, ``names``): sort the distinct units of a stored table and put names for the references."""

    def number(batches):
        before, name = None, _first_number()
        for batch in batches:
            if not batch.num_rows:
                continue
            unit = batch.column(1)
            fresh = np.ones(batch.num_rows, dtype=np.int64)
            fresh[0] = unit[0].as_py() != before
            fresh[1:] = pc.not_equal(unit[1:], unit[:-1]).to_numpy(zero_copy_only=False)
            names = name + np.cumsum(fresh)
            before, name = unit[-1].as_py(), int(names[-1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names)], ["ref", "name"])

    names = (units.select("first_ref", F.posexplode("fresh").alias("at", "unit"))
             .select((F.col("first_ref") + F.col("at")).alias("ref"), "unit")
             .repartition("unit").sortWithinPartitions("unit").mapInArrow(number, "ref long, name long"))
    return (units.select("row_key", F.posexplode("refs").alias("at", "ref")).join(names, "ref")
            .groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("at", "name"))).alias("named"))
            .select("row_key", F.col("named.name").alias("names")))


def exact_duplicates(docs: DataFrame, doc_id: str, text: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``) of every row.

    Texts are equal if they are identical after lower-casing A-Z; a null counts as empty.
    Of equal texts the row with the largest id is ``kept``, and ``keep_id`` is its id. If
    several rows share that id one of them stays. A null id is smaller than all others.
    ``text_sha256`` is the digest of the lower-cased text. Other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.monotonically_increasing_id().alias("row_key"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    blocks = materialize(_cut_blocks(source, block_bytes), spark, "text-blocks")
    units, named, level = blocks, [], 0
    while units is not None:
        state = materialize(_name(units), spark, "block-names")
        named.append(state.where("size(names) = 1").selectExpr("row_key", f"array({level}, names[0]) AS identity"))
        longer = state.where("size(names) > 1")
        units = None if longer.isEmpty() else materialize(_pair_names(longer), spark, "name-pairs")
        level += 1
    identities = named[0]
    for more in named[1:]:
        identities = identities.unionByName(more)
    rows = materialize(blocks.select("row_key", "id", "text_sha256").join(identities, "row_key"), spark, "named-texts")
    groups = rows.groupBy("identity").agg(F.count("*").alias("group_size"), F.max(F.struct("id", "row_key")).alias("last"))
    groups = materialize(groups, spark, "text-groups")
    return join_counted(rows, groups, "identity", "group_size").select(
        F.col("id").alias(doc_id), F.col("last.id").alias("keep_id"), "group_size",
        (F.col("row_key") == F.col("last.row_key")).alias("kept"), "text_sha256")
