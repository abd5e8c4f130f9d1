"""Alignment of two tokenizers: which tokens of one stand for which tokens of the other.

Both tokenizers cover the same bytes, so a text falls into the smallest groups of tokens
that begin and end together. They are found by pointer jumping: every token points to the
token that overlaps it and reaches farthest to the right, successors are doubled until
nothing moves, and the token where a chain ends labels the group.

Texts are tokenized by segment: a space before a visible ASCII character always starts a
new token in both vocabularies, and most segments recur, so each is tokenized once.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.joins import join_counted
from plantledger.llm.words import slices, text_bytes
from plantledger.session import materialize

#: Segments that a task remembers. Those not met again for a while are forgotten.
MOST_SEGMENTS = 1 << 17
#: Segments that are tokenized in one call. Each takes about a kilobyte until the call ends.
CALL_SEGMENTS = 1 << 13
#: Segments that the byte-level tokenizer gets as one text; each text has a fixed cost.
RUN_SEGMENTS = 1 << 6
SLICE_BYTES = 1 << 20
#: Groups with more links than this are linked by distinct tokens.
LARGE_GROUP = 256
#: Pairs of tokens that are broadcast with their counts, at most.
MOST_PAIRS = 1 << 20


class Tokenizers:
    """A byte-level vocabulary file (JSON) and a SentencePiece model, loaded where they are first used."""

    def __init__(self, byte_level: str, pieces: str):
        self.byte_level, self.pieces = byte_level, pieces

    def __reduce__(self):
        return Tokenizers, (self.byte_level, self.pieces)

    @cached_property
    def _a(self):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.byte_level)
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _b(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=self.pieces)

    @cached_property
    def token_bytes(self) -> tuple[list[bytes], list[bytes]]:
        """What each id of either vocabulary stands for."""
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        letters = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        a = [b""] * self._a.get_vocab_size()
        for entry, number in self._a.get_vocab().items():
            a[number] = bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()
        b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
             for i, piece in enumerate(map(self._b.id_to_piece, range(self._b.get_piece_size())))]
        return a, b

    def _encode_a(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._a.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_runs(self, segments: list[bytes]) -> list[list[int]]:
        """The ids of A for each segment. Runs of segments are encoded as one text and cut where segments end."""
        spell = self.token_bytes[0]
        runs = _runs(segments)
        found = []
        for run, ids in zip(runs, self._encode_a([b"".join(run).decode() for run in runs])):
            spelled = [spell[i] for i in ids]
            ends = {end: at for at, end in enumerate(accumulate(map(len, spelled)), 1)}
            cuts = [ends.get(end) for end in accumulate(map(len, run))]
            if b"".join(spelled) == b"".join(run) and None not in cuts:
                found += [ids[begin:end] for begin, end in zip([0, *cuts], cuts)]
            else:
                found += self._encode_a([segment.decode() for segment in run])
        return found

    def encode(self, segments: list[bytes]) -> list[tuple[bytes, bytes]]:
        """The ids of each segment (which starts with a space) as packed integers; none if its bytes don't come back."""
        firsts = self._encode_runs(segments)
        seconds = self._b.encode([segment[1:].decode() for segment in segments], num_threads=1)
        spell_a, spell_b = self.token_bytes
        return [
            (array("i", a).tobytes(), array("i", b).tobytes())
            if b"".join([spell_a[i] for i in a]) == segment == b"".join([spell_b[i] for i in b]) else (b"", b"")
            for segment, a, b in zip(segments, firsts, seconds)]


def _runs(segments: list[bytes]) -> list[list[bytes]]:
    """Segments in runs that fall into the same segments again when each is joined to one text."""
    runs: list[list[bytes]] = []
    last = b" "
    for segment in segments:
        if last[-1] == 32 or not 32 < segment[1] < 127 or len(runs[-1]) == RUN_SEGMENTS:
            runs.append([])
        runs[-1].append(segment)
        last = segment
    return runs


class RecentSegments:
    """The tokens of segments met lately, at most about ``most`` of them; others are encoded when they are asked for."""

    def __init__(self, encode: Callable[[list[bytes]], list[tuple[bytes, bytes]]], most: int):
        self.encode, self.most = encode, most
        self.young: dict[bytes, tuple[bytes, bytes]] = {}
        self.old: dict[bytes, tuple[bytes, bytes]] = {}

    def tokens(self, segments: list[bytes]) -> list[tuple[bytes, bytes]]:
        """The tokens of distinct segments."""
        if 2 * len(self.young) > self.most:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        new = []
        for segment in segments:
            if segment not in young:
                if segment in old:
                    young[segment] = old[segment]
                else:
                    new.append(segment)
        for at in range(0, len(new), CALL_SEGMENTS):
            part = new[at:at + CALL_SEGMENTS]
            young.update(zip(part, self.encode(part)))
        return [young[segment] for segment in segments]


def _segments(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """(row of each segment, segments) of a space and each text; null and empty texts have none."""
    held = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    spaced = pc.binary_join_element_wise(pa.scalar(" ", texts.type), texts.take(pa.array(held)), pa.scalar("", texts.type))
    data, offsets = text_bytes(spaced)
    begins = np.zeros(len(data) + 1, dtype=bool)
    if len(data) > 2:
        visible = (data > 32) & (data < 127)
        begins[1:-2] = (data[1:-1] == 32) & visible[2:] & (data[:-2] != 32)
    begins[offsets] = True
    ends = np.flatnonzero(begins)
    cut = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])
    return held[np.searchsorted(offsets, ends[:-1], side="right") - 1], cut.dictionary_encode()


class Tokens(NamedTuple):
    """The tokens of some texts by one tokenizer, in order. ``end`` counts bytes over all texts."""

    row: np.ndarray
    id: np.ndarray
    end: np.ndarray


def _spread(packed: list[bytes], index: np.ndarray, row: np.ndarray, sizes: np.ndarray) -> Tokens:
    """The tokens of all segments, from those of the distinct ones."""
    ids = np.frombuffer(b"".join(packed), dtype=np.int32)
    counts = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
    begins, held = (np.cumsum(counts) - counts)[index], counts[index]
    place = np.arange(held.sum()) + np.repeat(begins - (np.cumsum(held) - held), held)
    found = ids[place]
    return Tokens(np.repeat(row, held), found, np.cumsum(sizes[found]))


def group_tokens(a_end: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of either side, numbered in order, from the ends of the tokens.

    Tokens of A point to the token of B that holds their last byte. Tokens of B do the
    same unless the one of A ends with them: then they are terminal.
    """
    to_b, to_a = np.searchsorted(b_end, a_end), np.searchsorted(a_end, b_end)
    own = np.arange(len(a_end), len(a_end) + len(b_end))
    terminal = a_end[to_a] == b_end
    follows = np.concatenate((len(a_end) + to_b, np.where(terminal, own, to_a)))
    while True:
        jumped = follows[follows]
        if np.array_equal(jumped, follows):
            break
        follows = jumped
    number = np.cumsum(terminal) - 1
    labels = number[follows - len(a_end)]
    return labels[:len(a_end)], labels[len(a_end):]


def _links(a: Tokens, b: Tokens, a_sizes: np.ndarray, b_sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, pair, times) of the distinct pairs of ids linked in each text; a pair is ``a * width + b``."""
    a_begin, b_begin = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    links = a_sizes * b_sizes
    small = np.where(links <= LARGE_GROUP, links, 0)
    group = np.repeat(np.arange(len(links)), small)
    step = np.arange(len(group)) - np.repeat(np.cumsum(small) - small, small)
    at = a_begin[group] + step // b_sizes[group]
    rows, pairs = [a.row[at]], [a.id[at].astype(np.int64) * width + b.id[b_begin[group] + step % b_sizes[group]]]
    times = [np.ones(len(group), dtype=np.int64)]
    for g in np.flatnonzero(links > LARGE_GROUP):
        a_ids, a_times = np.unique(a.id[a_begin[g]:a_begin[g] + a_sizes[g]], return_counts=True)
        b_ids, b_times = np.unique(b.id[b_begin[g]:b_begin[g] + b_sizes[g]], return_counts=True)
        pairs.append((a_ids.astype(np.int64)[:, None] * width + b_ids).ravel())
        times.append(np.outer(a_times, b_times).ravel())
        rows.append(np.full(len(pairs[-1]), a.row[a_begin[g]]))
    row, pair, count = map(np.concatenate, (rows, pairs, times))
    order = np.lexsort((pair, row))
    row, pair, count = row[order], pair[order], count[order]
    fresh = np.ones(len(row), dtype=bool)
    fresh[1:] = (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])
    at = np.flatnonzero(fresh)
    return row[at], pair[at], np.add.reduceat(count, at) if len(at) else count


def _align(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """For each (``row_key``, ``id``, ``text``) the sizes of its alignment and its distinct links."""

    def align(batches):
        recent = RecentSegments(tokenizers.encode, MOST_SEGMENTS)
        a_size, b_size = (np.array([len(t) for t in table]) for table in tokenizers.token_bytes)
        width = len(b_size)
        # Each id is written with a comma inside its side of a group, and with a bar or semicolon at its end.
        written = [f"{i}{mark}".encode() for marks, n in ((",|", len(a_size)), (",;", width)) for i in range(n) for mark in marks]
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                count = part.num_rows
                row, segments = _segments(part.column(2))
                distinct, index = segments.dictionary.to_pylist(), segments.indices.to_numpy()
                packed = recent.tokens(distinct)
                sound = np.fromiter((bool(p[0]) for p in packed), dtype=bool, count=len(packed))
                broken = np.zeros(count, dtype=bool)
                broken[row[~sound[index]]] = True
                row, index = row[~broken[row]], index[~broken[row]]
                a = _spread([p[0] for p in packed], index, row, a_size)
                b = _spread([p[1] for p in packed], index, row, b_size)
                a_group, b_group = group_tokens(a.end, b.end)
                a_sizes, b_sizes = np.bincount(a_group), np.bincount(b_group)
                group_row = b.row[np.cumsum(b_sizes) - 1]
                linked, pair, times = _links(a, b, a_sizes, b_sizes, width)
                a_last, b_last = np.diff(a_group, append=-1) != 0, np.diff(b_group, append=-1) != 0
                text = np.empty(len(a.id) + len(b.id), dtype=np.int64)
                text[np.arange(len(a.id)) + (np.cumsum(b_sizes) - b_sizes)[a_group]] = 2 * a.id + a_last
                text[np.arange(len(b.id)) + np.cumsum(a_sizes)[b_group]] = 2 * (len(a_size) + b.id) + b_last
                n_a, n_b = np.bincount(a.row, minlength=count), np.bincount(b.row, minlength=count)
                ends = np.cumsum(n_a + n_b)
                digests = [
                    hashlib.sha256(b"".join([written[i] for i in text[end - n:end].tolist()])[:-1]).hexdigest() if n else ""
                    for end, n in zip(ends.tolist(), (n_a + n_b).tolist())]
                cuts = pa.array(np.concatenate(([0], np.cumsum(np.bincount(linked, minlength=count)))), pa.int32())
                totals = np.bincount(group_row, a_sizes * b_sizes, minlength=count).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(n_a), pa.array(n_b), pa.array(np.bincount(group_row, minlength=count)),
                     pa.array(totals), pa.array(digests, pa.string()), pa.ListArray.from_arrays(cuts, pa.array(pair)),
                     pa.ListArray.from_arrays(cuts, pa.array(times))],
                    ["row_key", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return docs.mapInArrow(align, f"row_key long, id {docs.schema['id'].dataType.simpleString()}, n_a long, n_b long,"
                                  " n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>")


def align_tokenizers(docs: DataFrame, doc_id: str, text: str, byte_level: str, pieces: str) -> tuple[DataFrame, DataFrame]:
    """The alignment of each text, and how often tokens stand for each other.

    The first table has, for each row, the number of tokens of either side, of groups and
    of links (pairs of tokens in one group), ``n_best`` (links to the partner that the
    token of A has most often), ``count_sum`` (of the counts of its links) and a digest of
    its groups. Texts that a tokenizer doesn't give back exactly, empty texts and nulls
    have no tokens. Rows may share an id or have none; each gets a row of its own.

    The second table has (``a``, ``b``, ``count``, ``best``): a pair of ids, how many rows
    link it, and whether no partner of ``a`` is linked in more rows.
    """
    spark = docs.sparkSession
    tokenizers = Tokenizers(byte_level, pieces)
    width = len(tokenizers.token_bytes[1])
    source = docs.select(F.monotonically_increasing_id().alias("row_key"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    aligned = materialize(_align(source, tokenizers), spark, "aligned-texts")
    counted = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
                          .withColumn("a", F.floor(F.col("pair") / width)), spark, "linked-tokens")
    highest = counted.groupBy("a").agg(F.max("count").alias("highest"))
    counted = materialize(counted.join(F.broadcast(highest), "a").selectExpr("pair", "count", "count = highest AS best"),
                          spark, "token-counts")
    links = aligned.select("row_key", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row_key", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = (join_counted(links, counted, "pair", "count", MOST_PAIRS).groupBy("row_key")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("count")).alias("count_sum")))
    texts = aligned.drop("pairs", "times").join(sums, "row_key", "left").select(
        F.col("id").alias(doc_id), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
    return texts, counted.select(F.floor(F.col("pair") / width).alias("a"), (F.col("pair") % width).alias("b"), "count", "best")
