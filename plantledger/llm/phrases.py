"""Phrases whose words belong together, from exact n-gram counts in counting quotient filters.

Words get integer ids, so an n-gram packs into two halves of fixed width. An invertible
permutation spreads the packed n-grams evenly. The upper bits of the permuted value (the
quotient) say which filter an n-gram is in; the filter stores all other bits (the
remainder) and a counter. Nothing is lost: the n-gram can be computed back. Each task
fills filters of its own, and sorted filters of equal quotient are merged across tasks.

A phrase can't be more frequent than a part of it. So rare words end a phrase, and longer
n-grams are only counted if their parts may be frequent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantledger.llm.joins import join_counted
from plantledger.llm.words import mix, slices, split_words
from plantledger.session import WIDE_ROWS, materialize

#: Bytes that separate words, and those of them that end a piece of text.
BREAKS = np.zeros(256, dtype=bool)
BREAKS[list(b".,;:!?\x0a\x0b\x0c\x0d")] = True
BETWEEN = BREAKS.copy()
BETWEEN[[0x20, 0x09]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SLICE_BYTES = 4 << 20
#: N-grams that a task gathers before it passes its filters on, and that one quotient should hold.
FILTER_ENTRIES = 1 << 20
#: Size of the bitmap of frequent n-grams. N-grams that share a bit only add n-grams to count.
SLOT_BITS = 27
UNKNOWN_LANGUAGE = "und"


def _read_words(docs: DataFrame) -> DataFrame:
    """For each slice of (``lang``, ``text``) its words as numbers and what these stand for; 0 ends a piece."""

    def read(batches):
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = split_words(part.column(1), fold_case=False, between=BETWEEN)
                count = len(words.key)
                if not count:
                    continue
                edges = np.stack((words.start, words.end), axis=1).ravel()
                spans = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1,
                                              [None, pa.py_buffer(edges), pa.py_buffer(LOWER[words.data])])
                spelled = spans.take(pa.array(np.arange(count) * 2)).dictionary_encode()
                langs = part.column(0).fill_null(UNKNOWN_LANGUAGE).dictionary_encode()
                kinds = len(langs.dictionary)
                code = spelled.indices.to_numpy().astype(np.int64) * kinds + langs.indices.to_numpy()[words.row]
                distinct, number, times = np.unique(code, return_inverse=True, return_counts=True)
                ended = np.concatenate(([0], np.cumsum(BREAKS[words.data])))[words.start]
                cut = np.flatnonzero((np.diff(ended) > 0) | (np.diff(words.row) > 0)) + 1
                vocabulary = pa.StructArray.from_arrays(
                    [langs.dictionary.take(pa.array(distinct % kinds)),
                     spelled.dictionary.take(pa.array(distinct // kinds)).cast(pa.large_string()).cast(pa.string()), pa.array(times)],
                    ["lang", "word", "n"])
                yield pa.RecordBatch.from_arrays(
                    [_one_list(pa.array(np.insert(number + 1, cut, 0).astype(np.int32))), _one_list(vocabulary)],
                    ["tokens", "vocabulary"])

    return docs.mapInArrow(read, "tokens array<int>, vocabulary array<struct<lang: string, word: string, n: long>>")


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _number_rows(stored: DataFrame, place: str) -> DataFrame:
    """Add ``id``, counting from 1 without gaps. ``place`` is a stored ``monotonically_increasing_id``."""
    task = F.shiftright(place, 33)
    tasks = stored.groupBy(task.alias("task")).agg(F.count("*").alias("held"))
    before = F.sum("held").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("task", F.coalesce(before, F.lit(0)).alias("before"))
    return (stored.withColumn("task", task).join(F.broadcast(tasks), "task")
            .withColumn("id", F.col("before") + F.col(place) - F.shiftleft(F.col("task"), 33) + 1).drop("task", "before", place))


def _renumber(read: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The slices with ids of the lexicon for words, and 0 for words that it lacks.

    A slice meets its known words in one sorted group, so a task holds those of one slice at a time.
    """
    known = (read.select(F.col("slice").alias("of"), F.posexplode("vocabulary").alias("at", "entry"))
             .select("of", "at", F.col("entry.lang").alias("lang"), F.col("entry.word").alias("word"))
             .join(lexicon.select("lang", "word", "id"), ["lang", "word"]).select("of", "at", "id"))

    def put(part: pa.Table, known_words: pa.Table) -> pa.Table:
        tokens = part.column("tokens").combine_chunks().flatten().to_numpy()
        ids = np.zeros(int(tokens.max()) + 1, dtype=np.int32)
        ids[known_words.column("at").to_numpy() + 1] = known_words.column("id").to_numpy()
        ids = ids[tokens]
        held = np.ones(len(ids), dtype=bool)
        held[1:] = (ids[1:] != 0) | (ids[:-1] != 0)
        return pa.table({"tokens": _one_list(pa.array(ids[held]))})

    return (read.select("slice", "tokens").groupBy("slice").cogroup(known.groupBy("of"))
            .applyInArrow(put, "tokens array<int>"))


class Packing:
    """How n-grams of ``words`` ids below ``2**id_bits`` become a quotient and a remainder, and back."""

    def __init__(self, words: int, id_bits: int, quotient_bits: int):
        self.words, self.id_bits = words, id_bits
        self.each = (words + 1) // 2
        self.half = np.uint64(self.each * id_bits)
        self.mask = np.uint64((1 << int(self.half)) - 1)
        self.rest = self.half - np.uint64(min(quotient_bits, int(self.half)))

    def _mixed(self, half: np.ndarray, step: int) -> np.ndarray:
        return mix(half + np.uint64(step + 1)) & self.mask

    def permute(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(quotient, upper and lower part of the remainder) of n-grams, one in each row."""
        halves = [np.zeros(len(grams), dtype=np.uint64), np.zeros(len(grams), dtype=np.uint64)]
        for i in range(self.words):
            halves[i // self.each] = halves[i // self.each] << np.uint64(self.id_bits) | grams[:, i].astype(np.uint64)
        for step in range(4):
            halves[step % 2] = halves[step % 2] ^ self._mixed(halves[1 - step % 2], step)
        return halves[0] >> self.rest, halves[0] & np.uint64((1 << int(self.rest)) - 1), halves[1]

    def restore(self, quotient: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
        """The n-grams again."""
        halves = [quotient << self.rest | upper, lower]
        for step in reversed(range(4)):
            halves[step % 2] = halves[step % 2] ^ self._mixed(halves[1 - step % 2], step)
        grams = np.empty((len(lower), self.words), dtype=np.int64)
        for i in reversed(range(self.words)):
            grams[:, i] = halves[i // self.each] & np.uint64((1 << self.id_bits) - 1)
            halves[i // self.each] = halves[i // self.each] >> np.uint64(self.id_bits)
        return grams


def merge(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Sort entries by their keys, the first one counting most, and add up the counts of equal ones."""
    order = np.lexsort(keys[::-1])
    keys, counts = [k[order] for k in keys], counts[order]
    fresh = np.ones(len(counts), dtype=bool)
    fresh[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    at = np.flatnonzero(fresh)
    return [k[at] for k in keys], np.add.reduceat(counts, at) if len(at) else counts


def pack_filter(columns: list[np.ndarray]) -> bytes:
    """Columns of whole numbers as bytes, without the upper bytes that are 0 in all of them."""
    out = []
    for column in columns:
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        out += [bytes([width]), column.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()]
    return b"".join(out)


def unpack_filter(packed: bytes, entries: int, columns: int = 3) -> list[np.ndarray]:
    out, at = [], 0
    for _ in range(columns):
        width = packed[at]
        wide = np.zeros((entries, 8), dtype=np.uint8)
        wide[:, :width] = np.frombuffer(packed, np.uint8, entries * width, at + 1).reshape(width, entries).T
        out.append(wide.view("<u8").ravel())
        at += 1 + entries * width
    return out


def _slots(grams: np.ndarray) -> np.ndarray:
    key = np.zeros(len(grams), dtype=np.uint64)
    for column in grams.T:
        key = mix(key + column.astype(np.uint64) + np.uint64(1))
    return (key & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def _frequent_bitmap(grams: DataFrame) -> np.ndarray:
    """The slots of frequent n-grams as a bitmap of fixed size."""
    found = (grams.select(F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, cast(slot & 63 AS int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(1 << (SLOT_BITS - 6), dtype=np.int64)
    bitmap[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bitmap


def count_ngrams(tokens: DataFrame, words: int, id_bits: int, total: int, least: int, parts: np.ndarray | None) -> DataFrame:
    """(``gram``, ``f``, ``slot``) of all n-grams of ``words`` ids that occur ``least`` times or more.

    ``parts`` is the bitmap of frequent n-grams that are one word shorter.
    """
    packing = Packing(words, id_bits, max(8, (total // FILTER_ENTRIES).bit_length()))

    def fill(batches):
        held, size = [], 0

        def filters():
            (quotient, upper, lower), counts = merge(
                [np.concatenate(k) for k in zip(*held)], np.ones(size, dtype=np.int64))
            edges = np.concatenate(([0], np.flatnonzero(np.diff(quotient)) + 1, [len(quotient)]))
            packed = [pack_filter([upper[a:b], lower[a:b], counts[a:b].astype(np.uint64)]) for a, b in zip(edges, edges[1:])]
            return pa.RecordBatch.from_arrays(
                [pa.array(quotient[edges[:-1]].view(np.int64)), pa.array(np.diff(edges)), pa.array(packed, pa.binary())],
                ["quotient", "entries", "packed"])

        for batch in batches:
            for row in batch.column(0):
                ids = row.values.to_numpy()
                grams = np.lib.stride_tricks.sliding_window_view(ids, words) if len(ids) >= words else np.zeros((0, words), np.int32)
                grams = grams[(grams != 0).all(axis=1)]
                if parts is not None:
                    for part in (slice(0, words - 1), slice(1, words)):
                        slot = _slots(grams[:, part])
                        grams = grams[(parts[slot >> 6] >> (slot & 63)) & 1 == 1]
                if len(grams):
                    held.append(packing.permute(grams))
                    size += len(grams)
                if size > FILTER_ENTRIES:
                    yield filters()
                    held, size = [], 0
        if size:
            yield filters()

    def gather(batches):
        now, entries, size = None, [], 0

        def merged():
            upper, lower, counts = map(np.concatenate, zip(*entries))
            (upper, lower), counts = merge([upper, lower], counts)
            return [upper, lower, counts]

        def frequent():
            upper, lower, counts = merged()
            often = counts >= least
            grams = packing.restore(np.full(often.sum(), now, dtype=np.uint64), upper[often], lower[often])
            ends = pa.array(np.arange(len(grams) + 1) * words, pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(ends, pa.array(grams.ravel())), pa.array(counts[often].astype(np.int64)), pa.array(_slots(grams))],
                ["gram", "f", "slot"])

        for batch in batches:
            for quotient, count, packed in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if quotient != now and entries:
                    yield frequent()
                    entries, size = [], 0
                now = quotient
                entries.append(unpack_filter(packed, count))
                size += count
                if size > 4 * FILTER_ENTRIES:
                    entries = [merged()]
                    size = len(entries[0][0])
        if entries:
            yield frequent()

    return (tokens.mapInArrow(fill, "quotient long, entries long, packed binary").repartition("quotient")
            .sortWithinPartitions("quotient").mapInArrow(gather, "gram array<long>, f long, slot long"))


def _first(rows: DataFrame, order: list[Column], most: int, place: Column) -> DataFrame:
    """The rows of each ``lang`` whose place in the order is ``most`` or less, as ``rank``.

    Shares of a language are cut first, so no task orders a whole one.
    """
    shares = rows.withColumn("share", F.pmod(F.xxhash64("gram"), F.lit(64)))
    within = shares.withColumn("rank", place.over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most)
    return within.withColumn("rank", place.over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most).drop("share")


def mine_phrases(docs: DataFrame, text: str, lang: str, least: int = 30, longest: int = 4, most: int = 2_000) -> DataFrame:
    """The ``most`` best phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases are 2 to ``longest`` (at most 4) words that stand next to each other ``least``
    times or more (``a``) within a piece of text between punctuation marks or line ends.
    Case of A-Z doesn't matter. The score compares ``a`` with the counts ``l`` and ``r`` of
    the two parts at the phrase's weakest joint: two million times a / (l + r), rounded
    down. ``n`` counts all words of the language. A phrase is left out if a longer one
    that holds it has four fifths of its occurrences. A null language is ``und``; null and
    empty texts have no words.
    """
    spark = docs.sparkSession
    read = _read_words(docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")))
    read = materialize(read.withColumn("slice", F.monotonically_increasing_id()), spark, "read-words", **WIDE_ROWS)
    words = materialize(
        read.select(F.explode("vocabulary").alias("entry")).groupBy("entry.lang", "entry.word").agg(F.sum("entry.n").alias("f")),
        spark, "word-counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    often = words.where(F.col("f") >= least).withColumn("place", F.monotonically_increasing_id())
    lexicon = materialize(_number_rows(materialize(often, spark, "frequent-words"), "place"), spark, "lexicon")
    size, occurrences = lexicon.agg(F.count("*"), F.coalesce(F.sum("f"), F.lit(0))).first()
    tokens = materialize(_renumber(read, lexicon), spark, "numbered-words", **WIDE_ROWS)
    id_bits, parts = int(size).bit_length(), None
    counted = lexicon.select(F.array("id").alias("gram"), "f", "lang")
    for length in range(2, longest + 1):
        grams = materialize(count_ngrams(tokens, length, id_bits, int(occurrences), least, parts), spark, "frequent-ngrams")
        parts = _frequent_bitmap(grams)
        counted = counted.unionByName(grams.select("gram", "f", F.lit(None).cast("string").alias("lang")))
    counted = materialize(counted, spark, "frequent-parts")
    phrases = counted.where("size(gram) > 1").select("gram", F.col("f").alias("a"))

    def part(column: str, frequency: str) -> DataFrame:
        return counted.select(F.col("gram").alias(column), F.col("f").alias(frequency), *(["lang"] if column == "head" else []))

    joints = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(gram) - 1)"))).selectExpr(
        "gram", "a", "k", "slice(gram, 1, k) AS head", "slice(gram, k + 1, size(gram) - k) AS tail")
    joints = materialize(join_counted(materialize(joints, spark, "phrase-joints"), part("head", "l"), "head", "l"), spark, "joint-heads")
    score = F.expr("CAST((2000000 * CAST(a AS decimal(30,0))) div (CAST(l AS decimal(30,0)) + r) AS long)")
    scored = (join_counted(joints, part("tail", "r"), "tail", "r").withColumn("score", score).groupBy("gram")
              .agg(F.max("a").alias("a"), F.max("lang").alias("lang"), F.min(F.struct("score", "k", "l", "r")).alias("weakest"))
              .select("gram", "a", "lang", "weakest.score", "weakest.l", "weakest.r"))
    inner = F.expr("""flatten(transform(sequence(2, size(gram) - 1), n ->
                      transform(sequence(1, size(gram) - n + 1), i -> slice(gram, i, n))))""")
    longer = (phrases.where("size(gram) > 2").select(F.explode(inner).alias("gram"), F.col("a").alias("f"))
              .groupBy("gram").agg(F.max("f").alias("longer")))
    kept = (scored.join(longer, "gram", "left")
            .where("longer IS NULL OR 100 * CAST(longer AS decimal(30,0)) < 80 * CAST(a AS decimal(30,0))").drop("longer"))
    order = [F.col("score").desc(), F.col("a").desc()]
    best = materialize(_first(kept, order, most, F.rank()), spark, "best-phrases")
    spelled = (best.select("gram", F.posexplode("gram").alias("at", "id")).join(lexicon.select("id", "word"), "id")
               .groupBy("gram").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
               .select("gram", F.concat_ws(" ", "spelled.word").alias("phrase")))
    ranked = _first(best.drop("rank").join(spelled, "gram"), [*order, F.col("phrase")], most, F.row_number())
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
