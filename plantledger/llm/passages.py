"""Removal of passages that repeat across a corpus, found by runs of equal words.

A passage repeats if some run of ``least_words`` words in it also stands, in the same
order, at one earlier place. The words that such runs cover are cut, so a passage goes
from its first to its last repeated word, and phrases that only repeat one by one stay.

Most runs are unique, so their keys aren't compared. Each run is named by the least key
of the short runs in it, its anchor. Equal runs have equal anchors, and neighbours
mostly share theirs. Only runs whose anchor occurs again are looked up by their own key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.joins import free_name
from plantledger.llm.words import Words, slices, split_words, windows
from plantledger.session import materialize

ANCHOR_WORDS = 6
#: Size of the bitmap of repeated anchors. Anchors that share a bit only add runs to look up.
SLOT_BITS = 27


def _runs(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, key, anchor) of every run of ``least_words`` words within one text."""
    first, keys = windows(words, least_words)
    width = min(ANCHOR_WORDS, least_words)
    begins, short = windows(words, width)
    least = np.full(len(words.key), np.iinfo(np.uint64).max, dtype=np.uint64)
    least[begins] = short
    span, wanted = 1, least_words - width + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        span += step
    return first, keys, least[first] if len(first) else least[:0]


def _repeated_anchors(docs: DataFrame, text: str, least_words: int) -> np.ndarray:
    """A bitmap, as 64-bit integers, of the anchors that occur at two or more places."""
    reach = least_words - min(ANCHOR_WORDS, least_words) + 1

    def anchors(batches):
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(0), fold_case=True)
                first, _, anchor = _runs(words, least_words)
                fresh = np.ones(len(anchor), dtype=bool)
                fresh[1:] = (anchor[1:] != anchor[:-1]) | (words.row[first[1:]] != words.row[first[:-1]])
                # One place is the anchor of at most ``reach`` runs in a row; more of them hold it again.
                begins = np.flatnonzero(fresh)
                place = np.arange(len(anchor)) - np.repeat(begins, np.diff(np.append(begins, len(anchor))))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[place % reach == 0].view(np.int64))], ["anchor"])

    slot = F.col("anchor").bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
    found = (docs.select(text).mapInArrow(anchors, "anchor long").groupBy("anchor").count().where("count > 1")
             .select(F.shiftright(slot, 6).alias("at"), F.expr("shiftleft(1L, cast(anchor & 63 AS int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (SLOT_BITS - 6), dtype=np.int64)
    bitmap[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bitmap


def _candidates(texts: pa.Array, least_words: int, bitmap: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, and (first word, key, place of the first equal run in the text) of each run that may repeat."""
    words = split_words(texts, fold_case=True)
    first, keys, anchor = _runs(words, least_words)
    slot = (anchor & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)
    held = (bitmap[slot >> 6] >> (slot & 63)) & 1 == 1
    first, keys = first[held], keys[held].view(np.int64)
    order = np.lexsort((first, keys, words.row[first]))
    row, key = words.row[first[order]], keys[order]
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    earliest = np.empty(len(order), dtype=np.int64)
    earliest[order] = first[order][fresh][np.cumsum(fresh) - 1]
    return words, first, keys, earliest


def _cut(text: bytes, covered: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[bytes, list[dict]]:
    """The text without its covered words and what lies between them, and the byte offsets of the cuts."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], covered, [0]))))
    spans, kept, at = [], [], 0
    for first, beyond in zip(edges[::2], edges[1::2]):
        a, b = int(start[first]), int(end[beyond - 1])
        spans.append({"start": a, "end": b})
        kept.append(text[at:a])
        at = b
    return b"".join([*kept, text[at:]]), spans


def remove_repeats(docs: DataFrame, rank: str, text: str, least_words: int) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``removed`` (array of start, end).

    A passage is ``least_words`` or more words that stand in the same order in a document
    of smaller ``rank`` (a unique column), or earlier in the same document without
    overlap. Case of A-Z and white space don't matter. Offsets count UTF-8 bytes of the
    original text. Texts without repeats, empty texts and nulls come back unchanged, with
    an empty array. Rows without a rank are never cut and keep no passage for others. A
    column ``removed`` that the table already has is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("removed")
    owner, owned_runs = free_name(docs, "owner"), free_name(docs, "owned_runs")
    ranked = docs.where(F.col(rank).isNotNull()).select(rank, text)
    bitmap = _repeated_anchors(ranked, text, least_words)

    def places(batches):
        for batch in batches:
            for part in slices(batch, text):
                words, first, keys, earliest = _candidates(part.column(1), least_words, bitmap)
                once = first == earliest
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(words.row[first[once]])), pa.array(keys[once])], ["rank", "run"])

    kind = docs.schema[rank].dataType.simpleString()
    owners = (ranked.mapInArrow(places, f"rank {kind}, run long").groupBy("run").agg(F.min("rank").alias(owner))
              .groupBy(owner).agg(F.collect_list("run").alias(owned_runs)))
    owners = materialize(owners, spark, "first-runs")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    names = docs.columns
    at, by = names.index(text), names.index(rank)

    def cut(batches):
        for batch in batches:
            for part in slices(batch, text):
                words, first, keys, earliest = _candidates(part.column(at), least_words, bitmap)
                rows = np.arange(part.num_rows + 1)
                bounds, runs = np.searchsorted(words.row, rows), np.searchsorted(words.row[first], rows)
                texts, spans = part.column(at).to_pylist(), [[] for _ in range(part.num_rows)]
                for i in np.flatnonzero(np.diff(runs)):
                    if not part.column(by)[i].is_valid:
                        continue
                    a, b, mine = bounds[i], bounds[i + 1], slice(runs[i], runs[i + 1])
                    owned = part.column(owned_runs)[i].values
                    later = first[mine] >= earliest[mine] + least_words
                    later |= ~np.isin(keys[mine], owned.to_numpy() if owned is not None else [])
                    begins = first[mine][later] - a
                    if len(begins):
                        change = np.bincount(begins, minlength=b - a + 1) - np.bincount(begins + least_words, minlength=b - a + 1)
                        cleaned, spans[i] = _cut(texts[i].encode(), np.cumsum(change[:-1]) > 0, words.start[a:b] - words.offsets[i],
                                                 words.end[a:b] - words.offsets[i])
                        texts[i] = cleaned.decode()
                columns = [pa.array(texts, pa.string()) if i == at else part.column(i) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, span)], [*names, "removed"])

    joined = docs.join(owners, F.col(rank) == F.col(owner), "left").drop(owner)
    return joined.mapInArrow(cut, f"{fields}, removed array<struct<start: long, end: long>>")
