"""Byte-pair encoding and decoding of whole text columns with a given vocabulary.

All distinct words of a slice of a partition are merged together. An index maps each
mergeable pair to every position where it occurs; the lowest-ranked active pair is
merged everywhere at once, and only the lists of the pairs beside it change. Cost
follows the distinct words, not the length of the texts.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain, islice, tee

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from plantledger.llm.words import slices

#: Control characters that Python takes for white space and the vocabulary's pattern doesn't.
SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(
    "[" + "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not SEPARATORS.match(c)) + "]+")


#: Words remembered in a task before it starts afresh; this bounds memory and changes no result.
MOST_KNOWN_WORDS = 1_000_000


def byte_characters() -> list[str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(hidden)) for b in range(256)]


class PairMerger:
    """Applies ranked merges to many symbol sequences at once."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        codes = self._code(left, right)
        self.order = np.argsort(codes, kind="stable")
        self.codes = codes[self.order]
        self.left, self.right, self.merged = left, right, merged

    @staticmethod
    def _code(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where it never merges."""
        wanted = self._code(left, right)
        at = np.minimum(np.searchsorted(self.codes, wanted), len(self.codes) - 1)
        return np.where(self.codes[at] == wanted, self.order[at], -1)

    def merge(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Merge in place; ``last`` marks the end of each sequence. Symbols merged away become -1."""
        size = len(symbols)
        following = np.arange(1, size + 1)
        following[last] = -1
        before = np.arange(-1, size - 1)
        before[1:][last[:-1]] = -1
        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            ranks = self.ranks(symbols[positions], symbols[following[positions]])
            keep = ranks >= 0
            if not keep.any():
                return
            ranks, positions = ranks[keep], positions[keep]
            order = np.argsort(ranks, kind="stable")
            ranks, positions = ranks[order], positions[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, part in zip(ranks[np.concatenate(([0], cuts))].tolist(), np.split(positions, cuts)):
                if rank in index:
                    index[rank].append(part)
                else:
                    index[rank] = [part]
                    heapq.heappush(active, rank)

        add(np.flatnonzero(following >= 0))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right = self.left[rank], self.right[rank]
            second = following[at]
            holds = (symbols[at] == left) & (second >= 0)
            holds &= symbols[second] == right
            at, second = at[holds], second[holds]
            if left == right and len(at) > 1:
                at = np.unique(at)
                second = following[at]
                chained = np.concatenate(([False], second[:-1] == at[1:]))
                place = np.arange(len(at))
                begun = np.maximum.accumulate(np.where(chained, 0, place))
                odd = (place - begun) % 2 == 1
                at, second = at[~odd], second[~odd]
            if not len(at):
                continue
            symbols[at] = self.merged[rank]
            symbols[second] = -1
            beyond = following[second]
            following[at] = beyond
            linked = beyond >= 0
            before[beyond[linked]] = at[linked]
            behind = before[at]
            behind = behind[behind >= 0]
            behind = behind[symbols[behind] >= 0]
            add(np.concatenate((at[linked], behind)))
        return symbols


class WordIndex(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordVocabulary:
    """A lower-casing byte-pair vocabulary with word ends, read from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        ids: dict[str, int] = model["vocab"]
        end = model["end_of_word_suffix"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.merger = PairMerger(np.array([ids[a] for a, _ in merges]), np.array([ids[b] for _, b in merges]),
                                 np.array([ids[a + b] for a, b in merges]))
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters])
        self.final = np.array([ids[c + end] for c in characters])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in ids.items()} | {i: t for t, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern)

    def words(self, text: str) -> list[str]:
        """The text's lower-case words; a special token in the text stands as a word after a line feed."""
        if "<|" in text and (parts := self.split_special.split(text))[1:]:
            return list(chain.from_iterable(
                ["\n" + part] if i % 2 else self.words(part) for i, part in enumerate(parts)))
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return WHITE_SPACE.sub(" ", text).strip(" ").split(" ") if SEPARATORS.search(text) else text.split()

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all the words, one after the other, and how many each word has."""
        pieces, owner = [], []
        for at, word in enumerate(words):
            if word.startswith("\n"):
                continue
            found = [word] if word.isalpha() and word.isascii() else self.pieces.findall(word)
            pieces += found
            owner += [at] * len(found)
        encoded = [piece.encode() for piece in pieces]
        lengths = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        data = np.frombuffer(b"".join(encoded), dtype=np.uint8)
        last = np.zeros(len(data), dtype=bool)
        last[np.cumsum(lengths) - 1] = True
        symbols = self.merger.merge(np.where(last, self.final[data], self.inner[data]), last)
        kept = symbols >= 0
        holder = np.repeat(np.array(owner, dtype=np.int64), lengths)[kept]
        ids = symbols[kept]
        marks = [at for at, word in enumerate(words) if word.startswith("\n")]
        if marks:
            holder = np.concatenate((holder, marks))
            ids = np.concatenate((ids, [self.special[words[at][1:]] for at in marks]))
            order = np.argsort(holder, kind="stable")
            holder, ids = holder[order], ids[order]
        return ids.astype("<u4"), np.bincount(holder, minlength=len(words))

    def encode(self, batches: Iterable[list[str]]) -> Iterator[list[np.ndarray]]:
        """Token ids of each text of each batch. Words met before are not merged again."""
        known, ids, begins, counts = WordIndex(), np.zeros(0, "<u4"), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for texts in batches:
            if len(known) > MOST_KNOWN_WORDS:
                known, ids, begins, counts = WordIndex(), ids[:0], begins[:0], counts[:0]
            rows = [np.fromiter(map(known.__getitem__, self.words(text)), dtype=np.int32) for text in texts]
            fresh, held = self.encode_words(list(islice(known, len(counts), None)))
            begins = np.concatenate((begins, len(ids) + np.cumsum(held) - held))
            ids, counts = np.concatenate((ids, fresh)), np.concatenate((counts, held))
            yield [self._gather(ids, begins[row], counts[row]) for row in rows]

    @staticmethod
    def _gather(ids: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
        ends = np.cumsum(counts)
        return ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins - ends + counts, counts)]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' texts with a blank between them, word ends and special tokens included."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


_LOADED: dict[str, WordVocabulary] = {}


def load_vocabulary(path: str) -> WordVocabulary:
    """The vocabulary of a file, read once in each Python process."""
    if path not in _LOADED:
        _LOADED[path] = WordVocabulary(path)
    return _LOADED[path]


def encoded_slices(vocab: WordVocabulary, batches: Iterable[pa.RecordBatch], text: str):
    """Slices of the batches, each with the token ids of its texts; nulls count as empty."""
    parts, texts = tee(part for batch in batches for part in slices(batch, text, 6 << 20))
    return zip(parts, vocab.encode([t or "" for t in part.column(text).to_pylist()] for part in texts))


def encode_texts(docs: DataFrame, text: str, vocabulary: str) -> DataFrame:
    """Add ``token_ids`` (array<int>) and ``decoded``, the text that the ids stand for.

    ``vocabulary`` is the path of a tokenizer file present on every executor. Null and
    empty texts have no tokens and decode to an empty text. Columns of these names that
    ``docs`` already has are replaced.
    """
    docs = docs.drop("token_ids", "decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def encode(batches):
        vocab = load_vocabulary(vocabulary)
        for part, rows in encoded_slices(vocab, batches, text):
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([ids.astype(np.int32) for ids in rows], pa.list_(pa.int32())),
                 pa.array(map(vocab.decode, rows), pa.string())],
                [*part.schema.names, "token_ids", "decoded"])

    return docs.mapInArrow(encode, f"{fields}, token_ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, doc_id: str, text: str, vocabulary: str) -> DataFrame:
    """Token count and SHA-256 of the ids (little-endian, 32 bits) and of the decoded text.

    The same encoding as ``encode_texts``, for checks that needn't store the tokens.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def digest(batches):
        vocab = load_vocabulary(vocabulary)
        for part, rows in encoded_slices(vocab, batches, text):
            yield pa.RecordBatch.from_arrays([
                part.column(0), pa.array(map(len, rows), pa.int64()),
                pa.array([hashlib.sha256(ids.tobytes()).hexdigest() for ids in rows], pa.string()),
                pa.array([hashlib.sha256(vocab.decode(ids).encode()).hexdigest() for ids in rows], pa.string()),
            ], [doc_id, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(doc_id, text).mapInArrow(
        digest, f"`{doc_id}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
