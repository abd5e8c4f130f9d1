"""Exact set-similarity join of documents on word n-grams.

Documents and n-grams form a sparse incidence matrix; the product of the matrix with
its transpose counts shared n-grams. Two documents can only reach the wanted similarity
if they share one of their rarest n-grams, so the product is first formed over those
columns alone. Pairs whose sizes, or the parities of their n-grams over hashed column
blocks, rule the similarity out are discarded before the full overlap is counted.

Only links between different texts are formed. Within a group of near copies every
document is compared with one of the group first; the remaining pairs are compared
where they could still join two components. So the work follows the number of
documents, and every document still gets the component that all links give it.
"""

from __future__ import annotations

import hashlib
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantledger.llm.components import connected_components
from plantledger.llm.words import runs, shingles, slices, split_words
from plantledger.session import materialize

#: Counters of the frequency sketch, for n-grams and again for words. They order the n-grams;
#: any order gives the same result.
SLOT_BITS = 21
SLOTS = 1 << SLOT_BITS
PARITY_WORDS = 8
#: One in so many n-grams belongs to the column block that is compared before whole sets.
BLOCKS = 8
SLICE_BYTES = 1 << 20


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _by_row(rows: np.ndarray, order: np.ndarray, count: int) -> np.ndarray:
    """``order`` with the rows together, otherwise unchanged."""
    small = rows[order].astype(np.uint16) if count < 1 << 16 else rows[order]
    return order[np.argsort(small, kind="stable")]


def _ngram_sets(texts: pa.Array, width: int, weights: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(row, key, rank) of the distinct n-grams of each text, ordered by row and key.

    Low ranks mark n-grams that few texts can be expected to hold.
    """
    words = split_words(texts, fold_case=True)
    first, beyond, keys = runs(words, width)
    rows = words.row[first]
    order = _by_row(rows, np.argsort(keys), len(texts))
    rows, keys = rows[order], keys[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
    if weights is None:
        return rows[fresh], keys[fresh]
    sums = np.concatenate(([0], np.cumsum(weights[SLOTS + _slot(words.key)].astype(np.int64))))
    common_words = (sums[beyond] - sums[first])[order][fresh]
    keys = keys[fresh]
    return rows[fresh], keys, np.minimum(common_words + 8 * weights[_slot(keys)].astype(np.int64), 65535).astype(np.uint16)


def frequency_sketch(docs: DataFrame, text: str, width: int) -> np.ndarray:
    """How frequent the n-grams, then the words, of each hash slot are, as a coarse logarithm.

    Tasks only report slots that stand out (the others count as 0), and the result has
    one small number for each slot, so its size is fixed.
    """

    def count(batches):
        ngrams, words = np.zeros(SLOTS, dtype=np.uint32), np.zeros(SLOTS, dtype=np.uint32)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                split = split_words(part.column(0), fold_case=True)
                np.add.at(words, _slot(split.key), 1)
                np.add.at(ngrams, _slot(shingles(split, width)[1]), 1)
        for begin, total in ((0, ngrams), (SLOTS, words)):
            high = np.flatnonzero(total > 4 + 4 * total.mean())
            yield pa.RecordBatch.from_arrays([pa.array(begin + high), pa.array(total[high].astype(np.int64))], ["slot", "n"])

    found = (docs.select(text).mapInArrow(count, "slot long, n long")
             .groupBy("slot").agg(F.sum("n").alias("n")).toArrow())
    weights = np.zeros(2 * SLOTS, dtype=np.uint16)
    weights[found.column("slot").to_numpy()] = 1 + 64 * np.log2(1 + found.column("n").to_numpy())
    return weights


def _parities(rows: np.ndarray, keys: np.ndarray, count: int) -> list[pa.Array]:
    """For each row, whether it has an odd number of n-grams in each of 512 hashed column blocks."""
    bits = 64 * PARITY_WORDS
    held = np.bincount(rows * bits + (keys % np.uint64(bits)).astype(np.int64), minlength=count * bits)
    words = np.packbits((held & 1).astype(np.uint8).reshape(count, bits), axis=1).view(np.int64)
    return [pa.array(words[:, i].copy()) for i in range(PARITY_WORDS)]


PARITIES = [f"p{i}" for i in range(PARITY_WORDS)]


def _listed(rows: np.ndarray, keys: np.ndarray, count: int, kind: type) -> pa.Array:
    """The keys of each row as a list, all 64 bits of them or the upper 32."""
    keys = keys.view(np.int64) if kind is np.int64 else (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=count)))), pa.int32()),
                                    pa.array(keys))


def _rare_ngrams(docs: DataFrame, doc_id: str, text: str, width: int, percent: int, weights: np.ndarray) -> DataFrame:
    """One row for each document: set size, digest and parities of the set, and its rarest n-grams.

    A set that a task has met before gets no n-grams again; equal digests link it. Rows
    without an id link to nothing and get none either.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def index(batches):
        seen = set()
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                rows, keys, ranks = _ngram_sets(part.column(1), width, weights)
                count = part.num_rows
                sizes = np.bincount(rows, minlength=count)
                ends = np.cumsum(sizes)
                part_of = keys % np.uint64(BLOCKS) == 0
                digests = [hashlib.md5(keys[e - n:e].tobytes()).digest() if n else None for e, n in zip(ends, sizes)]
                ranked = keys[_by_row(rows, np.argsort(ranks, kind="stable"), count)].view(np.int64)
                rare = []
                named = part.column(0).is_valid().to_pylist()
                for end, size, digest, has_id in zip(ends.tolist(), sizes.tolist(), digests, named):
                    alone = not has_id or digest is None or digest in seen or size * 100 < percent * (size + 1)
                    if has_id:
                        seen.add(digest)
                    prefix = size - -(-size * percent // 100) + 1
                    rare.append(None if alone else ranked[end - size:end - size + prefix])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                     pa.array(rare, pa.list_(pa.int64())), _listed(rows[part_of], keys[part_of], count, np.int32),
                     *_parities(rows, keys, count)],
                    [doc_id, "n_shingles", "digest", "rare", "block", *PARITIES])

    parities = ", ".join(f"{p} long" for p in PARITIES)
    return docs.select(doc_id, text).mapInArrow(
        index, f"`{doc_id}` {kind}, n_shingles long, digest binary, rare array<long>, block array<int>, {parities}")


def _full_sets(docs: DataFrame, doc_id: str, text: str, width: int, pairs: DataFrame, kind: type) -> DataFrame:
    """(doc, grams): the whole n-gram sets of the documents in ``pairs``, and of few others.

    A bitmap of fixed size says which documents to skip, so the texts aren't shuffled.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    item = "long" if kind is np.int64 else "int"

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SLOTS))

    wanted = np.zeros(SLOTS, dtype=bool)
    wanted[pairs.select(F.explode(F.array(slot("a"), slot("b"))).alias("slot")).distinct().toArrow()
           .column(0).to_numpy()] = True

    def build(batches):
        for batch in batches:
            batch = batch.filter(pa.array(wanted[batch.column(2).to_numpy()]))
            for part in slices(batch, text, SLICE_BYTES):
                rows, keys = _ngram_sets(part.column(1), width)
                yield pa.RecordBatch.from_arrays([part.column(0), _listed(rows, keys, part.num_rows, kind)], ["doc", "grams"])

    return docs.select(doc_id, text, slot(doc_id).alias("slot")).mapInArrow(build, f"doc {id_type}, grams array<{item}>")


def similarity_components(docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """(id, ``n_shingles``, ``component_id``): documents linked by a Jaccard similarity of ``percent`` or more.

    The sets hold the distinct runs of ``width`` words, the case of A-Z ignored; fewer
    words count as one run. ``component_id`` is the smallest id reachable by links. Texts
    without words (and nulls) have no n-grams and link to nothing. Ids should be unique:
    rows that share one are linked through it. A row without an id has no component.
    """
    spark = docs.sparkSession
    weights = frequency_sketch(docs, text, width)
    index = materialize(_rare_ngrams(docs, doc_id, text, width, percent, weights), spark, "ngram-index")
    named = index.where(F.col(doc_id).isNotNull())
    marks = named.where("rare IS NOT NULL").select(F.col(doc_id).alias("doc"), F.col("n_shingles").alias("size"), *PARITIES)
    blocks = named.select(F.col(doc_id).alias("doc"), "block")

    def side(rows: DataFrame, name: str) -> DataFrame:
        """Rows with their columns named after one side of a pair."""
        return rows.select(*(F.col(c).alias(name if c == "doc" else f"{name}_{c}") for c in rows.columns))

    def possible() -> Column:
        """Whether sizes and parities leave room for the similarity."""
        apart = sum((F.bit_count(F.col(f"a_{p}").bitwiseXOR(F.col(f"b_{p}"))) for p in PARITIES), F.lit(0))
        return (100 + percent) * apart <= (100 - percent) * (F.col("a_size") + F.col("b_size"))

    def overlaps(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
        """Add ``shared``, the equal entries of a list column of both sides."""
        sets = sets.select("doc", column)
        return (pairs.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
                .withColumn("shared", F.size(F.array_intersect(f"a_{column}", f"b_{column}")).cast("long")))

    def reaches(shared: Column) -> Column:
        return 100 * shared >= percent * (F.col("a_size") + F.col("b_size") - shared)

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that reach the similarity: one column block is compared first, then whole sets.

        Whole sets are compared by half of each key. Where keys that agree by chance could
        decide, the whole keys are compared.
        """
        apart = F.size("a_block") + F.size("b_block") - 2 * F.col("shared")
        near = materialize(
            overlaps(pairs, blocks, "block")
            .where((100 + percent) * apart <= (100 - percent) * (F.col("a_size") + F.col("b_size")))
            .select("a", "b", "a_size", "b_size"), spark, "ngram-near-pairs")
        halves = materialize(_full_sets(docs, doc_id, text, width, near, np.int32), spark, "ngram-half-sets")
        chance = 4 + F.shiftright(F.col("a_size") * F.col("b_size"), 29)
        met = materialize(overlaps(near, halves, "grams").where(reaches(F.col("shared") + chance))
                          .select("a", "b", "a_size", "b_size", reaches(F.col("shared") - chance).alias("sure")),
                          spark, "ngram-links")
        doubtful = met.where("NOT sure").drop("sure")
        exact = _full_sets(docs, doc_id, text, width, doubtful, np.int64)
        return met.where("sure").select("a", "b").union(
            materialize(overlaps(doubtful, exact, "grams").where(reaches(F.col("shared"))).select("a", "b"),
                        spark, "ngram-exact-links"))

    places = named.where("rare IS NOT NULL").select(F.col(doc_id).alias("doc"), F.posexplode("rare").alias("at", "gram"))
    columns = (places.groupBy("gram")
               .agg(F.min(F.struct("at", "doc")).alias("first"), F.min("doc").alias("least"), F.max("doc").alias("most"))
               .where("least != most").select("gram", F.col("first.doc").alias("pivot")))
    shared = materialize(places.join(columns, "gram").select("doc", "pivot").distinct(), spark, "ngram-shared")

    stars = shared.where("doc != pivot").select(F.col("pivot").alias("a"), F.col("doc").alias("b"))
    stars = materialize(stars.join(side(marks, "a"), "a").join(side(marks, "b"), "b").where(possible())
                        .select("a", "b", "a_size", "b_size"), spark, "ngram-pairs")
    copies = (named.join(named.where("digest IS NOT NULL").groupBy("digest").agg(F.min(doc_id).alias("a")), "digest")
              .select("a", F.col(doc_id).alias("b")).where("a != b"))
    links = linked(stars).union(copies)
    found = connected_components(links, "a", "b")

    # Texts that share a rare n-gram share the pivot of that n-gram. Pairs that the links so far leave in
    # different components are compared if one of them isn't in the component of their pivot.
    parts = found.select(F.col("node").alias("doc"), F.col("component").alias("part"))
    near = shared.join(parts, "doc", "left").withColumn("part", F.coalesce("part", "doc"))
    near = near.join(parts.select(F.col("doc").alias("pivot"), F.col("part").alias("pivot_part")), "pivot", "left")
    outside = F.col("part") != F.coalesce("pivot_part", "pivot")
    split = near.where(outside).select("pivot").distinct()
    band = F.floor(F.log(F.col("size")) / log(100 / percent + 1e-9)).cast("int")
    near = (near.join(split, "pivot", "left_semi").withColumn("outside", outside).drop("pivot_part").join(marks, "doc")
            .withColumn("band", band))
    left = side(near.where("outside"), "a")
    right = side(near.withColumn("band", F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)]))), "b")
    sizes_fit = 100 * F.least("a_size", "b_size") >= percent * F.greatest("a_size", "b_size")
    late = (left.join(right, (left.a_pivot == right.b_pivot) & (left.a_band == right.b_band)
                      & (F.col("a_part") != F.col("b_part")) & sizes_fit & possible())
            .select("a", "b", "a_size", "b_size").distinct())
    tried = stars.select("a", "b").union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
    late = materialize(late.join(tried, ["a", "b"], "left_anti"), spark, "ngram-late-pairs")
    if not late.isEmpty():
        found = connected_components(links.union(linked(late)), "a", "b")
    return (index.select(doc_id, "n_shingles").join(found, F.col(doc_id) == found.node, "left")
            .select(doc_id, "n_shingles", F.coalesce("component", doc_id).alias("component_id")))
