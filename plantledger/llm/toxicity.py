"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Terms are learned from labelled texts. Levenshtein automata of all terms, intersected
with the trie of the lexicon, become one table of transitions, through which all
distinct words of a slice run side by side. Every hit is then read in its context: terms
inside quotation marks or beside words of reporting count as quotation, terms beside
words of address as abuse.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.linear import fit_logistic, sigmoid
from plantledger.llm.words import NO_LETTER, Words, slices, split_words

#: Words of reporting (English, German, French, Spanish), and words that address somebody.
REPORTING = ("said", "says", "called", "calls", "wrote", "word", "words", "term", "quote", "quoted", "insult", "insults",
             "sagte", "nannte", "wort", "begriff", "dit", "mot", "terme", "dijo", "palabra", "insulto")
ADDRESS = ("you", "your", "youre", "du", "dich", "ihr", "tu", "toi", "vous", "eres", "usted")
CONTEXT_WORDS = 8
CONTEXT_BYTES = 60
#: Weights before any label is seen: intercept, terms in any spelling, misspelled terms among them, quoted
#: terms, addressed terms, words with a toxic stem, and the share of these.
PRIOR = np.array([-3.0, 4.0, -0.5, 0.5, 1.0, 0.0, 3.0])
#: What the automaton says of a word with a toxic stem; other words get their edit distance or -1.
STEM = 3
STEM_LETTERS = range(3, 8)


class Automaton(NamedTuple):
    """A table of transitions over bytes. ``accepts`` is the edit distance to the nearest term, or -1."""

    table: np.ndarray
    accepts: np.ndarray
    longest: int


def build_automaton(terms: list[str], stems: list[str]) -> Automaton:
    """Accept every string within reach of a term (one edit, or two from eight letters on) or with a stem.

    A state is a set of (place in the trie, edits so far), so terms share their beginnings.
    """
    nodes: list[dict[int, int]] = [{}]
    ends, allowed, stem_ends = {}, [0], set()
    for term, is_stem in [*((t, False) for t in terms), *((t, True) for t in stems)]:
        at, limit = 0, 0 if is_stem or len(term) < 4 else 1 if len(term) < 8 else 2
        for byte in term.encode():
            allowed[at] = max(allowed[at], limit)
            if byte not in nodes[at]:
                nodes[at][byte] = len(nodes)
                nodes.append({})
                allowed.append(0)
            at = nodes[at][byte]
        allowed[at] = max(allowed[at], limit)
        if is_stem:
            stem_ends.add(at)
        else:
            ends[at] = limit

    def closed(places: dict[int, int]) -> frozenset:
        """Add the places reached by leaving out letters of a term."""
        open_places = list(places.items())
        while open_places:
            at, edits = open_places.pop()
            for below in nodes[at].values():
                if edits < allowed[below] and places.get(below, 9) > edits + 1:
                    places[below] = edits + 1
                    open_places.append((below, edits + 1))
        return frozenset(places.items())

    states = {frozenset(): 0, (begin := closed({0: 0})): 1}
    table, todo = [np.zeros(256, dtype=np.int32), None], [begin]
    letters = sorted({byte for node in nodes for byte in node})
    while todo:
        state = todo.pop()
        row = np.zeros(256, dtype=np.int32)
        for byte in [None, *letters]:
            reached: dict[int, int] = {}
            for at, edits in state:
                steps = [(at, edits + (edits > 0 or at not in stem_ends))] + [(below, edits + (letter != byte)) for letter, below in nodes[at].items()]
                for place, cost in steps:
                    if cost <= allowed[place] and reached.get(place, 9) > cost:
                        reached[place] = cost
            following = closed(reached)
            if following not in states:
                states[following] = len(states)
                table.append(None)
                todo.append(following)
            if byte is None:
                row[:] = states[following]
            else:
                row[byte] = states[following]
        table[states[state]] = row
    accepts = np.full(len(states), -1, dtype=np.int8)
    for state, number in states.items():
        found = [edits for at, edits in state if at in ends and edits <= ends[at]]
        accepts[number] = min(found) if found else STEM if any(at in stem_ends and not edits for at, edits in state) else -1
    return Automaton(np.stack(table), accepts, max((len(t.encode()) for t in [*terms, *stems]), default=0) + 2)


class Lexicon(NamedTuple):
    """Learned terms and stems, their automaton, and known harmless words close to a term."""

    terms: list[str]
    stems: list[str]
    automaton: Automaton
    harmless: np.ndarray


def _words(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), fold_case=False, between=NO_LETTER)


def _keys(words: tuple[str, ...] | list[str]) -> np.ndarray:
    return np.unique(split_words(pa.array(words, pa.string()), fold_case=False, between=NO_LETTER).key)


def distances(words: Words, automaton: Automaton) -> np.ndarray:
    """Edit distance of each word to the nearest term in reach, ``STEM``, or -1 for all other words."""
    _, first, same = np.unique(words.key, return_index=True, return_inverse=True)
    start, end = words.start[first], words.end[first]
    state = np.ones(len(first), dtype=np.int32)
    for step in range(automaton.longest):
        at = np.flatnonzero(start + step < end)
        state[at] = automaton.table[state[at], words.data[start[at] + step]]
    found = automaton.accepts[state]
    found[(end - start > automaton.longest) & (found != STEM)] = -1
    return found[same]


def _near(marked: np.ndarray, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Whether a marked word of the same text lies within the context of each position."""
    found = np.zeros(len(at), dtype=bool)
    for shift in range(-CONTEXT_WORDS, CONTEXT_WORDS + 1):
        other = np.clip(at + shift, 0, len(marked) - 1)
        found |= marked[other] & (rows[other] == rows[at])
    return found


def term_features(words: Words, lexicon: Lexicon) -> np.ndarray:
    """A row for each text: intercept, then logarithms of how many terms stand as what."""
    out = np.zeros((words.rows, len(PRIOR)))
    out[:, 0] = 1
    distance = distances(words, lexicon.automaton)
    stems = np.bincount(words.row[distance == STEM], minlength=words.rows)
    out[:, 5] = np.log1p(stems)
    out[:, 6] = np.minimum(50 * stems / np.maximum(words.counts(), 1), 2)
    at = np.flatnonzero((distance >= 0) & (distance != STEM))
    at = at[(distance[at] == 0) | ~np.isin(words.key[at], lexicon.harmless)]
    if not len(at):
        return out
    marks = np.concatenate(([0], np.cumsum(words.data == 0x22)))
    start, end, row = words.start[at], words.end[at], words.row[at]
    opened = marks[start] > marks[np.maximum(start - CONTEXT_BYTES, words.offsets[row])]
    closed = marks[np.minimum(end + CONTEXT_BYTES, words.offsets[row + 1])] > marks[end]
    inside = (marks[start] - marks[words.offsets[row]]) % 2 == 1
    quoted = (opened & closed & inside) | _near(np.isin(words.key, _keys(REPORTING)), at, words.row)
    addressed = _near(np.isin(words.key, _keys(ADDRESS)), at, words.row) & ~quoted
    exact = distance[at] == 0
    for column, held in enumerate((~quoted, ~exact & ~quoted, quoted, addressed), start=1):
        out[:, column] = np.log1p(np.bincount(row[held], minlength=words.rows))
    return out


def _straight_quotes(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, "[“”„«»]", '"')


def _letters(words: Words, at: np.ndarray) -> list[str]:
    return [words.data[a:b].tobytes().decode() for a, b in zip(words.start[at].tolist(), words.end[at].tolist())]


def learn_terms(sample: pa.Table, text: str, label: str, most_terms: int = 500) -> Lexicon:
    """Terms and stems that explain the labelled texts, chosen one by one for the texts not yet explained.

    A word that only goes along with a chosen term explains nothing more and is left out.
    A stem counts in a text where it begins two words or more, and one in 125.
    """
    texts, toxic = sample.column(text).combine_chunks(), sample.column(label).to_numpy().astype(bool)
    words, rows = _words(texts), max(1, len(texts))
    _, first, index = np.unique(words.key, return_index=True, return_inverse=True)
    spelled = _letters(words, first)
    pairs = [np.unique(index * rows + words.row)]
    names = list(spelled)
    for letters in STEM_LETTERS:
        known: dict[str, int] = {}
        stem = np.array([known.setdefault(w[:letters], len(known)) if len(w) >= letters else -1 for w in spelled], dtype=np.int64)
        held = stem[index] >= 0
        pair, times = np.unique(stem[index][held] * rows + words.row[held], return_counts=True)
        often = (times >= 2) & (125 * times >= words.counts()[pair % rows])
        pairs.append(pair[often] + len(names) * rows)
        names += known
    pair = np.concatenate(pairs)
    term, row = pair // rows, pair % rows
    bad = np.bincount(term[toxic[row]], minlength=len(names))
    clean = np.bincount(term[~toxic[row]], minlength=len(names))
    candidate = (bad >= 3) & (bad * (~toxic).sum() > 30 * (clean + 0.1) * toxic.sum())
    useful = candidate[term] & toxic[row]
    term, row = term[useful], row[useful]
    chosen, unexplained = [], toxic.copy()
    while len(chosen) < most_terms:
        gain = np.bincount(term[unexplained[row]], minlength=len(names) or 1)
        best = int(gain.argmax())
        if gain[best] < max(3, 0.005 * toxic.sum()):
            break
        chosen.append(best)
        unexplained[row[term == best]] = False
    whole = [c for c in chosen if c < len(spelled)]
    if whole:
        usual = np.median(bad[whole])
        whole = [c for c in whole if bad[c] >= usual / 4]
        whole += [c for c in np.flatnonzero(candidate[:len(spelled)] & (bad[:len(spelled)] >= usual / 2)) if c not in whole]
    terms = sorted(names[c] for c in whole)
    stems = sorted(names[c] for c in chosen if c >= len(spelled))
    automaton = build_automaton(terms, stems)
    distance = distances(words, automaton)
    close = (distance > 0) & (distance != STEM) & ~toxic[words.row]
    return Lexicon(terms, stems, automaton, np.unique(words.key[close]))


def score_toxicity(docs: DataFrame, doc_id: str, text: str, labelled: DataFrame, label: str) -> DataFrame:
    """(id, ``score`` between 0 and 1, ``predicted`` 1 from a half on) for every document.

    ``labelled`` holds texts with a 0/1 ``label`` and is fetched to the driver, so draw a
    sample of bounded size. Only the text enters a score. Texts without terms, empty texts
    and nulls get the same low score.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(text, F.col(label).cast("int"))
    sample = usable.toArrow().combine_chunks()
    lexicon = learn_terms(sample, text, label)
    weights = PRIOR
    if sample.num_rows:
        rows = term_features(_words(_straight_quotes(sample.column(text).combine_chunks())), lexicon)
        weights = fit_logistic(rows, sample.column(label).to_numpy().astype(float), PRIOR, strength=1.0)
    kind = docs.schema[doc_id].dataType.simpleString()

    def score(batches):
        for batch in batches:
            for part in slices(batch, text):
                score = sigmoid(term_features(_words(_straight_quotes(part.column(1))), lexicon) @ weights)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], [doc_id, "score", "predicted"])

    return docs.select(doc_id, text).mapInArrow(score, f"`{doc_id}` {kind}, score double, predicted int")
