"""Search for short test items inside long documents.

A short item shares only a sliver of a long document's shingles, so whole-document
MinHash would miss it. Items are partitioned by size instead, and for each size class
every document is covered by overlapping windows little longer than its items. An item
and the window around it then resemble each other, and equal MinHash values find them.
Exact shingle containment in the whole document decides.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantledger.llm.words import NO_LETTER, shingles, slices, split_words

#: MinHash values of each window. An item contained to 80 % shares each with a chance above
#: a fifth, so it is missed less than once in 10,000 times.
HASHES = 48
#: Shingles of the smallest block; windows begin at every block.
BLOCK = 8
#: Items of so few shingles are looked up by each of them; in a window they would be outnumbered.
FEW = 2
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NONE = np.uint64((1 << 64) - 1)


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    return shingles(split_words(pc.utf8_lower(texts), fold_case=False, between=NO_LETTER), width)


class ItemIndex:
    """MinHash values of a block of items, by size class."""

    def __init__(self, texts: pa.Array, width: int):
        rows, keys = _shingles(texts, width)
        bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        self.sets = [np.unique(keys[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        self.classes: dict[int, list[dict[int, list[int]]]] = {}
        self.screens: dict[int, np.ndarray] = {}
        few: dict[int, list[int]] = defaultdict(list)
        for item, held in enumerate(self.sets):
            if len(held) <= FEW:
                for key in held.tolist():
                    few[key].append(item)
            else:
                level = max(0, int(np.ceil(np.log2(len(held) / BLOCK))))
                tables = self.classes.setdefault(level, [defaultdict(list) for _ in range(HASHES)])
                for table, factor in zip(tables, _FACTORS):
                    table[int((held * factor).min())].append(item)
        self.few, self.few_keys = dict(few), np.fromiter(few, dtype=np.uint64)
        for level, tables in self.classes.items():
            screen = np.zeros((HASHES, 1 << 16), dtype=bool)
            for line, table in zip(screen, tables):
                line[np.fromiter(table, dtype=np.uint64) & np.uint64(0xFFFF)] = True
            self.screens[level] = screen

    def candidates(self, rows: np.ndarray, keys: np.ndarray) -> set[tuple[int, int]]:
        """(row, item) wherever a window of the row and the item share a MinHash value, or a short item a shingle."""
        found: set[tuple[int, int]] = set()
        for at in np.flatnonzero(np.isin(keys, self.few_keys)).tolist() if self.few else ():
            found.update((int(rows[at]), item) for item in self.few[int(keys[at])])
        if not len(keys) or not self.classes:
            return found
        fresh = np.concatenate(([True], rows[1:] != rows[:-1]))
        begins = np.flatnonzero(fresh)
        place = np.arange(len(rows)) - np.repeat(begins, np.diff(np.concatenate((begins, [len(rows)]))))
        blocks = np.flatnonzero(place % BLOCK == 0)
        owner = rows[blocks]
        for number, factor in enumerate(_FACTORS):
            single = np.minimum.reduceat(keys * factor, blocks)
            window = single
            for level in range(max(self.classes) + 1):
                if level in self.classes:
                    least = np.minimum(window, self._ahead(single, owner, 1 << level))
                    hits = np.flatnonzero(self.screens[level][number][least & np.uint64(0xFFFF)])
                    table = self.classes[level][number]
                    for at, value in zip(hits.tolist(), least[hits].tolist()):
                        found.update((int(owner[at]), item) for item in table.get(value, ()))
                window = np.minimum(window, self._ahead(window, owner, 1 << level))
        return found

    @staticmethod
    def _ahead(values: np.ndarray, owner: np.ndarray, steps: int) -> np.ndarray:
        """The values ``steps`` blocks further on in the same row."""
        out = np.full(len(values), _NONE)
        if steps < len(values):
            same = owner[steps:] == owner[:-steps]
            out[:-steps][same] = values[steps:][same]
        return out


def contained_items(docs: DataFrame, doc_id: str, text: str, items: DataFrame, item_id: str, item_text: str,
                    width: int = 5, percent: int = 80, items_bytes: int = 16 << 20) -> DataFrame:
    """(doc id, item id, ``containment``): items with ``percent`` or more of their shingles in a document.

    Words are runs of letters and digits in lower case. An item of fewer than
    ``width`` words is only found where it is a whole document. Empty and null items are
    found nowhere. Every document is searched for every item: the items are taken in
    blocks of about ``items_bytes`` of text, with one pass over the documents for each
    block, so what a task holds doesn't grow with the number of items.
    """
    doc_type, item_type = docs.schema[doc_id].dataType.simpleString(), items.schema[item_id].dataType.simpleString()
    total = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    passes = int(total) // items_bytes + 1
    schema = f"`{doc_id}` {doc_type}, `{item_id}` {item_type}, containment double"

    def search_for(ids: pa.Array, texts: pa.Array) -> DataFrame:
        def search(batches):
            index = ItemIndex(texts, width)
            for batch in batches:
                for part in slices(batch, text):
                    rows, keys = _shingles(part.column(1), width)
                    at, which, shares = [], [], []
                    for row, item in sorted(index.candidates(rows, keys)):
                        a, b = np.searchsorted(rows, (row, row + 1))
                        share = np.isin(index.sets[item], keys[a:b]).mean()
                        if 100 * share >= percent:
                            at.append(row)
                            which.append(item)
                            shares.append(share)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(at, pa.int64())), ids.take(pa.array(which, pa.int64())),
                         pa.array(shares, pa.float64())], [doc_id, item_id, "containment"])

        return docs.select(doc_id, text).mapInArrow(search, schema)

    found = None
    for number in range(passes):
        block = (items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(passes)) == number)
                 .select(item_id, item_text).toArrow().combine_chunks())
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in block.columns]
        hits = search_for(*columns)
        found = hits if found is None else found.unionAll(hits)
    return found
