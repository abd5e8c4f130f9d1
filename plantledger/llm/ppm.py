"""Text scores by prediction by partial matching over bytes.

The model is a trie of byte contexts of up to five bytes, counted over all training
texts. A byte is predicted from the longest context that has met it; every shorter
context costs an escape, whose probability follows from how many different bytes the
context has met, and bytes ruled out by longer contexts are excluded from the shorter.

A text counts as its words in lower case, each followed by a blank, and one end mark.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.words import Words, mix, slices, split_words
from plantledger.session import materialize

ORDER = 5
BLANK, END = 0x20, 0x0A
END_KEY = np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Words that make up one in so many training tokens are looked up in memory; there can't be more of them.
MOST_FREQUENT = 50_000
#: Entries of the trie that a task holds at once.
TRIE_ENTRIES = 8_000_000


def count_words(docs: DataFrame, text: str, training: str) -> DataFrame:
    """(``key``, ``n``): the distinct words of the training texts, and the end mark, with their counts."""

    def count(batches):
        for batch in batches:
            for part in slices(batch, text, 16 << 20):
                words = split_words(part.column(0), fold_case=True)
                taught = part.column(1).to_numpy(zero_copy_only=False).astype(bool)
                key, times = np.unique(words.key[taught[words.row]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(key, END_KEY).view(np.int64)), pa.array(np.append(times, taught.sum()))], ["key", "n"])

    return (docs.select(text, training).mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).where("n > 0"))


def coded_bytes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, code) of every byte, blank and end mark; a code holds the five bytes before it and the byte."""
    sizes, count = words.end - words.start, words.counts()
    letters = np.bincount(words.row, sizes + 1, minlength=words.rows).astype(np.int64)
    stride = letters + 1 + ORDER
    begins = np.cumsum(stride) - stride
    before = np.concatenate(([0], np.cumsum(sizes + 1)))
    at = begins[words.row] + ORDER + before[:-1] - before[(np.cumsum(count) - count)[words.row]]
    spread = np.zeros(int(stride.sum()), dtype=np.uint8)
    spread[begins + ORDER - 1] = BLANK
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    spread[np.repeat(at, sizes) + place] = _LOWER[words.data[np.repeat(words.start, sizes) + place]]
    spread[at + sizes] = BLANK
    spread[begins + ORDER + letters] = END
    codes = np.zeros(len(spread) - ORDER, dtype=np.int64)
    for back in range(ORDER + 1):
        codes |= spread[back:back + len(codes)].astype(np.int64) << (8 * (ORDER - back))
    row = np.repeat(np.arange(words.rows), stride)[:len(codes)]
    real = np.ones(len(codes), dtype=bool)
    real[(begins[1:, None] - 1 - np.arange(ORDER)).ravel()] = False
    return row[real], codes[real]


def count_contexts(docs: DataFrame, text: str, training: str) -> DataFrame:
    """(``code``, ``n``): every context of any text with its next byte, and how often training texts hold it."""

    def count(batches):
        for batch in batches:
            held, times = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
            for part in slices(batch, text):
                row, codes = coded_bytes(split_words(part.column(0), fold_case=True))
                taught = part.column(1).to_numpy(zero_copy_only=False).astype(bool)
                code, same = np.unique(codes, return_inverse=True)
                fresh = np.bincount(same, taught[row], minlength=len(code)).astype(np.int64)
                held, same = np.unique(np.concatenate((held, code)), return_inverse=True)
                times = np.bincount(same, np.concatenate((times, fresh)), minlength=len(held)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(times)], ["code", "n"])

    return docs.select(text, training).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of sorted keys, 0 for the others."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def predict(codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of the last byte of each code, after the bytes before it.

    ``codes`` must hold every code that shares its last two context bytes with one of
    them. ``pairs`` counts each byte after each single context byte.
    """
    trained = counts > 0
    levels = []
    for order in range(ORDER, 1, -1):
        gram, same = np.unique(codes[trained] & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        n = np.zeros(len(gram), dtype=np.int64)
        np.add.at(n, same, counts[trained])
        levels.append((order, gram, n))
    single = np.flatnonzero(pairs)
    levels.append((1, single, pairs[single]))
    alone = pairs.reshape(256, 256).sum(0)
    levels.append((0, np.flatnonzero(alone), alone[alone > 0]))

    out, unmet = np.zeros(len(codes)), np.ones(len(codes), dtype=bool)
    ruled_out, kinds_out = np.zeros(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=np.int64)
    for (order, gram, n), below in zip(levels, [*levels[1:], None]):
        context, same, kinds = np.unique(gram >> 8, return_inverse=True, return_counts=True)
        total = np.zeros(len(context), dtype=np.int64)
        np.add.at(total, same, n)
        here = (codes >> 8) & ((1 << 8 * order) - 1)
        left = _found(context, total, here) - ruled_out
        kinds_here = _found(context, kinds, here)
        kinds_left = kinds_here - kinds_out
        times = _found(gram, n, codes & ((1 << 8 * (order + 1)) - 1))
        whole = 2 * np.maximum(left, 1)
        met = unmet & (times > 0)
        out[met] += np.log10((2 * times[met] - 1) / whole[met])
        unmet &= ~met
        escapes = unmet & (kinds_left > 0)
        out[escapes] += np.log10(kinds_left[escapes] / whole[escapes])
        if below is not None:
            excluded = np.zeros(len(context), dtype=np.int64)
            np.add.at(excluded, same, _found(below[1], below[2], gram & ((1 << 8 * order) - 1)))
            ruled_out = _found(context, excluded, here)
        kinds_out = kinds_here
    out[unmet] -= np.log10(np.maximum(256 - kinds_out[unmet], 1))
    return out


def score_contexts(contexts: DataFrame, parts: int) -> DataFrame:
    """(``code``, ``cost``) for every context and next byte, from the trie of trained ones.

    Contexts are dealt by their last two bytes, so a task holds all longer contexts that
    can escape to one another. The 65,536 counts of single-byte contexts go to all tasks.
    """
    found = contexts.groupBy((F.col("code").bitwiseAND(0xFFFF)).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(1 << 16, dtype=np.int64)
    pairs[found.column("pair").to_numpy()] = found.column("n").to_numpy()

    def score(table: pa.Table) -> pa.Table:
        codes = table.column("code").to_numpy()
        return pa.table({"code": codes, "cost": predict(codes, table.column("n").to_numpy(), pairs)})

    last_two = F.shiftright("code", 8).bitwiseAND(0xFFFF)
    return (contexts.withColumn("part", F.pmod(F.xxhash64(last_two), F.lit(parts)))
            .groupBy("part").applyInArrow(score, "code long, cost double"))


def model_scores(docs: DataFrame, doc_id: str, text: str, costs: DataFrame, entries: int) -> DataFrame:
    """(id, ``score``) with one row or more for each text: the sum of the costs of its bytes.

    The trie is taken in blocks of ``TRIE_ENTRIES``, with one pass over the texts for each.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    blocks = -(-entries // TRIE_ENTRIES) or 1
    found = None
    for number in range(blocks):
        block = costs.where(F.pmod(F.xxhash64("code"), F.lit(blocks)) == number).toArrow()
        codes, values = block.column("code").to_numpy(), block.column("cost").to_numpy()
        order = np.argsort(codes)
        codes, values = codes[order], values[order]

        def score(batches, codes=codes, values=values):
            for batch in batches:
                for part in slices(batch, text):
                    row, wanted = coded_bytes(split_words(part.column(1), fold_case=True))
                    code, same = np.unique(wanted, return_inverse=True)
                    total = np.bincount(row, _found(codes, values, code)[same], minlength=part.num_rows)
                    yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total)], [doc_id, "score"])

        scored = docs.select(doc_id, text).mapInArrow(score, f"`{doc_id}` {kind}, score double")
        found = scored if found is None else found.unionAll(scored)
    return found


def word_scores(docs: DataFrame, doc_id: str, text: str, words: DataFrame, total: int, kinds: int) -> DataFrame:
    """(id, ``n_tokens``, ``n_known``, ``base_score``) with several rows for each text.

    Frequent words are summed where the text is read; the others are joined with their counts.
    """
    whole = total + 0.5 * (kinds + 1)
    often = words.where((F.col("n") * MOST_FREQUENT >= total) | (F.col("key") == int(END_KEY))).toArrow()
    keys, times = often.column("key").to_numpy().view(np.uint64), often.column("n").to_numpy()
    if END_KEY not in keys:
        keys, times = np.append(keys, END_KEY), np.append(times, 0)
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    base, at_end = np.log10((times + 0.5) / whole), int(np.searchsorted(keys, END_KEY))
    kind = docs.schema[doc_id].dataType.simpleString()
    done = pa.struct([("tokens", pa.int64()), ("known", pa.int64()), ("base", pa.float64())])

    def count(batches):
        for batch in batches:
            for part in slices(batch, text):
                split, rows = split_words(part.column(1), fold_case=True), part.num_rows
                at = np.minimum(np.searchsorted(keys, split.key), len(keys) - 1)
                frequent = keys[at] == split.key
                row, at = split.row[frequent], at[frequent]
                sums = pa.StructArray.from_arrays(
                    [pa.array(split.counts() + 1), pa.array(np.bincount(row, minlength=rows) + int(times[at_end] > 0)),
                     pa.array(np.bincount(row, base[at], minlength=rows) + base[at_end])], fields=list(done))
                apart = mix(np.arange(rows, dtype=np.uint64) + np.uint64(len(split.key)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(apart.view(np.int64)), pa.array(np.zeros(rows, np.int32)), sums],
                    [doc_id, "key", "times", "done"])
                key, row = split.key[~frequent], split.row[~frequent]
                order = np.lexsort((key, row))
                key, row = key[order], row[order]
                fresh = np.ones(len(key), dtype=bool)
                fresh[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
                begins = np.flatnonzero(fresh)
                held = np.diff(np.append(begins, len(key))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row[begins])), pa.array(key[begins].view(np.int64)), pa.array(held),
                     pa.nulls(len(begins), done)], [doc_id, "key", "times", "done"])

    rows = docs.select(doc_id, text).mapInArrow(
        count, f"`{doc_id}` {kind}, key long, times int, done struct<tokens: long, known: long, base: double>")
    seen = F.coalesce("n", F.lit(0))
    return rows.join(words, "key", "left").select(
        doc_id, F.col("done.tokens").alias("n_tokens"),
        F.coalesce("done.known", F.when(seen > 0, F.col("times").cast("long")).otherwise(0)).alias("n_known"),
        F.coalesce("done.base", F.col("times") * F.log10((seen + 0.5) / whole)).alias("base_score"))


def score_texts(docs: DataFrame, doc_id: str, text: str, training: str) -> DataFrame:
    """Log10 probability of every text, with a word-frequency score to compare it with.

    ``training`` is a boolean column: only true rows teach the model; null counts as true.
    Returns the id, ``n_tokens`` (words and one end), ``n_known`` (tokens met in training),
    ``train_tokens``, ``base_score`` and ``score``. Null and empty texts consist of their
    end. Rows that share an id are scored together, as one document.
    """
    spark = docs.sparkSession
    docs = docs.select(doc_id, text, F.coalesce(training, F.lit(True)).alias("training"))
    words = materialize(count_words(docs, text, "training"), spark, "ppm-words")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    contexts = materialize(count_contexts(docs, text, "training"), spark, "ppm-contexts")
    entries = contexts.count()
    costs = materialize(score_contexts(contexts, parts=entries // 50_000 + 1), spark, "ppm-costs")
    counted = word_scores(docs, doc_id, text, words, int(total), kinds).withColumn("score", F.lit(None).cast("double"))
    scored = model_scores(docs, doc_id, text, costs, entries)
    return counted.unionByName(scored, allowMissingColumns=True).groupBy(doc_id).agg(
        F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(int(total)).alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
