"""Quality rules on labelled lines: a linear-chain conditional random field marks boilerplate.

Neighbouring lines tend to share a label, so lines are judged together: Viterbi decoding
finds the most probable labels of all lines of a text. A text is kept if enough of its
words lie in content lines.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.words import NO_LETTER, WHITE, Words, slices, split_words, windows

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_LETTER_START = (np.arange(256) & 0xC0) != 0x80
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
FEATURES = 14


def _between(mark: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many marked bytes lie in each span."""
    sums = np.concatenate(([0], np.cumsum(mark)))
    return sums[ends] - sums[begins]


def repeated_words(words: Words, width: int = 8) -> np.ndarray:
    """Marks the words that lie in a run of ``width`` words found twice or more in their text."""
    first, keys = windows(words, width)
    rows = words.row[first]
    order = np.lexsort((keys, rows))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    steps = np.zeros(len(words.key) + 1, dtype=np.int64)
    begins = first[order[twice]]
    np.add.at(steps, begins, 1)
    np.add.at(steps, begins + width, -1)
    return np.cumsum(steps)[:-1] > 0


def lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first word, word after the last) of every line with a word; lines end at line feeds."""
    breaks = np.concatenate(([0], np.cumsum(words.data == 0x0A)))[words.start]
    fresh = np.ones(len(words.key), dtype=bool)
    fresh[1:] = (breaks[1:] != breaks[:-1]) | (words.row[1:] != words.row[:-1])
    begins = np.flatnonzero(fresh)
    return words.row[begins], begins, np.concatenate((begins[1:], [len(words.key)])).astype(np.int64)[:len(begins)]


def line_features(words: Words, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row of numbers between 0 and 1 for each line."""
    a, b = words.start[begins], words.end[ends - 1]
    count, size = ends - begins, np.maximum(b - a, 1)
    first, final = words.data[words.start], words.data[words.end - 1]
    again = np.zeros(len(words.key), dtype=bool)
    again[1:] = words.key[1:] == words.key[:-1]
    again[begins] = False
    length = words.end - words.start
    symbols = _between(SYMBOLS[words.data], a, b) / size
    capitals = _between(_UPPER[words.data], a, b) / size
    repeats = _between(again, begins, ends) / count
    shouts = _between(final == 33, begins, ends) / count
    signs = _between(NO_LETTER[first] & (length == 1), begins, ends) / count
    return np.column_stack((
        np.ones(len(begins)), count <= 3, count >= 12, symbols, symbols > 0.03, symbols > 0.1, capitals, capitals > 0.4,
        repeats, repeats > 0.1, shouts > 0.3, signs > 0.1, repeated_words(words)[begins] & (repeats < 0.1),
        np.isin(final[ends - 1], list(b".!?\"')")),
    )).astype(float)


def _padded(rows: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows with lines, most lines first, their line counts, and where each row's lines begin."""
    sizes = np.bincount(rows, minlength=count)
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    order = order[:np.count_nonzero(sizes)]
    return order, sizes[order], begins[order]


def decode(rows: np.ndarray, scores: np.ndarray, change: np.ndarray, count: int) -> np.ndarray:
    """Viterbi labels of all lines (1: content). ``scores``: log odds of content; ``change``: 2 x 2 scores.

    All texts are decoded side by side, one line of each at a time.
    """
    order, sizes, begins = _padded(rows, scores, count)
    labels, back = np.zeros(len(scores), dtype=np.int8), np.zeros((len(scores), 2), dtype=np.int8)
    best = np.zeros((len(order), 2))
    last = sizes.max(initial=0)
    active = np.searchsorted(-sizes, -np.arange(1, last + 1), side="right")
    for step in range(last):
        held = active[step]
        at = begins[:held] + step
        if step:
            ways = best[:held, :, None] + change
            back[at] = ways.argmax(1)
            best[:held] = ways.max(1)
        best[:held, 1] += scores[at]
    state = best.argmax(1)
    for step in range(last - 1, -1, -1):
        held = active[step]
        at = begins[:held] + step
        labels[at] = state[:held]
        state[:held] = back[at, state[:held]]
    return labels


def fit_field(rows: np.ndarray, features: np.ndarray, labels: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transition scores of the field, by gradient ascent on the labels' likelihood."""
    count = int(rows.max(initial=-1)) + 1
    order, sizes, begins = _padded(rows, labels, count)
    last = sizes.max(initial=0)
    active = np.searchsorted(-sizes, -np.arange(1, last + 1), side="right")
    follows = np.zeros(len(rows), dtype=bool)
    follows[1:] = rows[1:] == rows[:-1]
    now = np.flatnonzero(follows)
    seen_change = np.zeros((2, 2))
    np.add.at(seen_change, (labels[now - 1], labels[now]), 1)
    weights, change = np.zeros(features.shape[1]), np.zeros((2, 2))
    speed_w, speed_c = np.full(len(weights), 1e-8), np.full((2, 2), 1e-8)
    for _ in range(steps if len(rows) else 0):
        scores = features @ weights
        forward, backward = np.zeros((len(rows), 2)), np.zeros((len(rows), 2))
        local = np.column_stack((np.zeros(len(rows)), scores))
        for step in range(last):
            at = begins[:active[step]] + step
            forward[at] = local[at]
            if step:
                forward[at] += np.logaddexp.reduce(forward[at - 1][:, :, None] + change, axis=1)
        for step in range(last - 2, -1, -1):
            at = begins[:active[step + 1]] + step
            backward[at] = np.logaddexp.reduce(change + (local[at + 1] + backward[at + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(forward + backward, axis=1)
        share = np.exp(forward[:, 1] + backward[:, 1] - total)
        pairs = np.exp(forward[now - 1][:, :, None] + change + (local[now] + backward[now])[:, None, :]
                       - total[now][:, None, None]).sum(0)
        step_w = features.T @ (labels - share) / len(rows) - 1e-3 * weights
        step_c = (seen_change - pairs) / len(rows) - 1e-3 * change
        speed_w += step_w ** 2
        speed_c += step_c ** 2
        weights += 0.3 * step_w / np.sqrt(speed_w)
        change += 0.3 * step_c / np.sqrt(speed_c)
    return weights, change


def learn_lines(sample: DataFrame, text: str, good: str) -> tuple[np.ndarray, np.ndarray]:
    """Fit the field on texts labelled 1 (their lines are content) or 0 (boilerplate).

    The line features of the sample are fetched to the driver, so draw one of bounded size.
    """

    def measure(batches):
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(0), False)
                row, begins, ends = lines(words)
                found = line_features(words, begins, ends)
                cuts = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=part.num_rows)))) * FEATURES
                yield pa.RecordBatch.from_arrays(
                    [part.column(1).cast(pa.int32()),
                     pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found.ravel()))], ["good", "lines"])

    labelled = sample.where(F.col(good).isNotNull() & F.col(text).isNotNull()).select(text, good)
    measured = labelled.mapInArrow(measure, "good int, lines array<double>").toArrow().combine_chunks()
    if not measured.num_rows:
        return np.zeros(FEATURES), np.zeros((2, 2))
    found = measured.column("lines").combine_chunks()
    row = np.repeat(np.arange(measured.num_rows), found.value_lengths().to_numpy(zero_copy_only=False) // FEATURES)
    return fit_field(row, found.flatten().to_numpy().reshape(-1, FEATURES), measured.column("good").to_numpy()[row])


def judge_lines(docs: DataFrame, doc_id: str, text: str, weights: np.ndarray, change: np.ndarray,
                least_content: float = 0.5) -> DataFrame:
    """Measurements and verdict of each document.

    ``kept`` is false with fewer than 20 words, with more than 30 % of the words in
    repeated runs, or with less than ``least_content`` of the words in content lines.
    ``content_share`` is 0 for texts without words and for nulls.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def judge(batches):
        for batch in batches:
            for part in slices(batch, text):
                words = split_words(part.column(1), False)
                count = words.counts()
                data, begin, end = words.data, words.offsets[:-1], words.offsets[1:]
                row, first, beyond = lines(words)
                content = decode(row, line_features(words, first, beyond) @ weights, change, part.num_rows)
                share = np.bincount(row, content * (beyond - first), minlength=part.num_rows) / np.maximum(count, 1)
                repeats = np.bincount(words.row, repeated_words(words), minlength=part.num_rows).astype(np.int64)
                doubles = []
                for raw in part.column(1).to_pylist():
                    held = [line for line in (raw or "").split("\n") if line.strip(" \t\n\r\v\f")]
                    doubles.append(len(held) - len(set(held)))
                failed = (count < 20) | (100 * repeats > 30 * count)
                columns = {
                    "n_words": count, "word_chars": _between(_LETTER_START[data] & ~WHITE[data], begin, end),
                    "n_symbols": _between(SYMBOLS[data], begin, end), "n_dup_lines": np.array(doubles, dtype=np.int64),
                    "n_repeat_words": repeats, "base_failed": failed, "kept": ~failed & (share >= least_content),
                    "content_share": share,
                }
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns.values())], [doc_id, *columns])

    return docs.select(doc_id, text).mapInArrow(
        judge, f"`{doc_id}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
               " base_failed boolean, kept boolean, content_share double")
