"""A quality classifier learned without hand labels.

Several rough heuristics vote on every document (good, junk, or no vote). Expectation
maximisation over the counts of vote patterns estimates how accurate each heuristic is,
and the posterior of each pattern labels a sample that trains a hashed linear scorer.
The scorer then judges all documents, also those on which the heuristics are silent.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.linear import fit_sparse, sigmoid
from plantledger.llm.sampling import draw_texts
from plantledger.llm.words import Words, mix, slices, split_words

BUCKETS = 1 << 15
GOOD, JUNK, SILENT = 1, 0, 2

_CLASS = np.full(256, 6, dtype=np.uint64)
for _at, _set in enumerate((range(97, 123), range(65, 91), range(48, 58), b".,;:?'\"()-", b"!", b"#*$%&|<>@^~_=+{}[]\\/")):
    _CLASS[list(_set)] = _at
_UPPER, _SYMBOL = _CLASS == 1, _CLASS == 5


def _shares(words: Words) -> dict[str, np.ndarray]:
    """Measurements of each text between 0 and 1 (0 for texts without words)."""
    count = np.maximum(words.counts(), 1)

    def of_words(mark: np.ndarray) -> np.ndarray:
        return np.bincount(words.row, mark, minlength=words.rows) / count

    first, final = words.data[words.start], words.data[words.end - 1]
    again = np.zeros(len(words.key), dtype=bool)
    again[1:] = (words.key[1:] == words.key[:-1]) & (words.row[1:] == words.row[:-1])
    beat = np.zeros(len(words.key), dtype=bool)
    beat[2:] = (words.key[2:] == words.key[:-2]) & (words.row[2:] == words.row[:-2])
    length = words.end - words.start
    return {
        "symbols": of_words(_SYMBOL[final] & (length > 1)),
        "capitals": of_words(_UPPER[first] & _UPPER[words.data[np.minimum(words.start + 1, words.end - 1)]]),
        "repeats": of_words(again),
        "beats": of_words(beat),
        "bars": of_words(_SYMBOL[first] & (length == 1)),
        "shouts": of_words(final == 33),
        "short": of_words((length <= 3) & ~_SYMBOL[first]),
    }


#: (measurement, junk from this share on, good up to this share). Few short words are a sign of junk in longer texts.
HEURISTICS = (("symbols", 0.2, 0.02), ("capitals", 0.5, 0.1), ("repeats", 0.15, 0.02), ("beats", 0.2, 0.05),
              ("bars", 0.15, 0.01), ("shouts", 0.3, 0.05))


def votes(words: Words) -> np.ndarray:
    """A row for each text and a column for each heuristic; texts without words are voted junk."""
    shares, columns = _shares(words), []
    for name, junk, good in HEURISTICS:
        columns.append(np.where(shares[name] >= junk, JUNK, np.where(shares[name] <= good, GOOD, SILENT)))
    enough = words.counts() >= 20
    columns.append(np.where(shares["short"] >= 0.2, GOOD, np.where((shares["short"] <= 0.05) & enough, JUNK, SILENT)))
    out = np.column_stack(columns)
    out[words.counts() == 0] = JUNK
    return out


#: Assumed shares of (junk, good, no) votes on junk and on good documents. Each labeller sees only
#: some kinds of junk, but seldom calls a good document junk. The counts of the corpus refine this.
PRIOR_VOTES = np.array([[0.25, 0.65, 0.1], [0.005, 0.895, 0.1]])


def fit_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that each vote pattern belongs to a good document.

    Expectation maximisation with a table of votes for each labeller and class, drawn
    towards ``PRIOR_VOTES`` as if by as many documents as the class holds.
    """
    good = np.where((patterns == JUNK).any(1), 0.1, 0.9)
    for _ in range(rounds):
        logs = []
        for share, prior in zip((1 - good, good), PRIOR_VOTES):
            held = counts * share
            log = np.full(len(patterns), np.log((held.sum() + 1) / (counts.sum() + 2)))
            for column in patterns.T:
                table = np.bincount(column, held, minlength=3) + prior * (held.sum() + 1)
                log += np.log(table / table.sum())[column]
            logs.append(log)
        before, good = good, sigmoid(logs[1] - logs[0])
        if np.abs(before - good).max() < 1e-6:
            break
    return good


def _buckets(words: Words) -> np.ndarray:
    """Two hashed features of each word: its form, and the word with whether it follows itself."""
    first, final = _CLASS[words.data[words.start]], _CLASS[words.data[words.end - 1]]
    second = _CLASS[words.data[np.minimum(words.start + 1, words.end - 1)]]
    length = np.minimum(words.end - words.start, 12).astype(np.uint64)
    again = np.zeros(len(words.key), dtype=np.uint64)
    again[1:] = (words.key[1:] == words.key[:-1]) & (words.row[1:] == words.row[:-1])
    form = (((first * np.uint64(8) + second) * np.uint64(8) + final) * np.uint64(16) + length) * np.uint64(2) + again
    half = np.uint64(BUCKETS // 2)
    return np.stack((mix(form + np.uint64(1)) % half, half + words.key % half)).astype(np.int64)


def score_quality(docs: DataFrame, text: str, sample_rows: int = 10_000) -> DataFrame:
    """``docs`` with ``quality`` (0 to 1) and ``keep`` (quality of a half or more).

    Votes are counted over all documents with words. The linear scorer is trained on at
    most about ``sample_rows`` different texts, drawn by their hash. Texts without words,
    and nulls, have quality 0 and teach nothing. With no documents at all the result is
    empty. Columns of these names that ``docs`` already has are replaced.
    """
    docs = docs.drop("quality", "keep")
    worded = docs.select(text).where(F.col(text).rlike(r"[^ \t\n\x0B\f\r]"))
    heuristics = len(HEURISTICS) + 1
    powers = 3 ** np.arange(heuristics)

    def vote(batches):
        total = np.zeros(3 ** heuristics, dtype=np.int64)
        for batch in batches:
            for part in slices(batch, text):
                total += np.bincount(votes(split_words(part.column(0), False)) @ powers, minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["pattern", "n"])

    counted = (worded.mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
               .orderBy("pattern").toArrow())
    pattern, number = counted.column("pattern").to_numpy(), counted.column("n").to_numpy()
    posterior = np.zeros(3 ** heuristics)
    if len(pattern):
        posterior[pattern] = fit_accuracies(pattern[:, None] // powers % 3, number)

    def features(batches):
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(0), False)
                code = np.concatenate([words.row * BUCKETS + b for b in _buckets(words)])
                code, held = np.unique(code, return_counts=True)
                row, column = code // BUCKETS, code % BUCKETS
                ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=part.num_rows))))
                value = held / np.maximum(words.counts(), 1)[row]
                label = posterior[votes(words) @ powers]
                offsets = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(label), pa.ListArray.from_arrays(offsets, pa.array(column, pa.int32())),
                     pa.ListArray.from_arrays(offsets, pa.array(value, pa.float32()))], ["label", "buckets", "shares"])

    sample = (draw_texts(worded, text, sample_rows)
              .mapInArrow(features, "label double, buckets array<int>, shares array<float>").toArrow().combine_chunks())
    weights, bias = np.zeros(BUCKETS), 0.0
    if sample.num_rows:
        lists = sample.column("buckets").combine_chunks()
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        weights, bias = fit_sparse(
            np.repeat(np.arange(sample.num_rows, dtype=np.int32), sizes), lists.flatten().to_numpy(),
            sample.column("shares").combine_chunks().flatten().to_numpy(), sample.column("label").to_numpy(), BUCKETS)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def score(batches):
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(text), False)
                total = np.bincount(words.row, sum(weights[b] for b in _buckets(words)), minlength=part.num_rows)
                count = words.counts()
                quality = np.where(count > 0, sigmoid(bias + total / np.maximum(count, 1)), 0.0)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(quality), pa.array(quality >= 0.5)],
                                                 [*part.schema.names, "quality", "keep"])

    return docs.mapInArrow(score, f"{fields}, quality double, keep boolean")
