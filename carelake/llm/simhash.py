"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit for each of 64 positions, set if more than half of the
hashes of the text's word shingles have it set. Documents are linked if their
fingerprints differ in few bits, and every connected group is one component.

Candidates come from a pigeonring over the fingerprint's segments. If two
fingerprints differ in at most d of 64 bits, then among m segments in a ring
there is one from which every chain of 1, 2, ... m segments differs in at most
its proportional share of d. The first segments of that chain have a share below
one bit, so they are equal: they are the join key. The rest of the chain prunes
the candidates before the full distance is taken.

Only distinct fingerprints are compared. Where very many of them share a key, no
pairs are made: two fingerprints differ in at most two bits exactly if flipping
one bit or none in each can give the same value, so those are linked through
such values, each group of equal values to its smallest fingerprint.

Null and empty texts have the fingerprint zero and are linked like any other;
a text with fewer words than a shingle is one shingle. Repeated rows are exact
copies. Only the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.batches import text_slices, texts_of
from carelake.llm.components import components
from carelake.session import checkpointed, ship_package

BITS = 64
SEED = 42
# Fingerprints with one key up to which all pairs are compared.
MOST_COMPARED = 64


def fingerprint(text: str, shingle_words: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer."""
    words = text.encode().lower().split()  # on bytes, these touch ASCII only
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in shingles], dtype=">u8")
    ones = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += part.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every whole text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [fingerprint(text, shingle_words) for text in texts_of(part, "text")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


class Ring:
    """The segments of a fingerprint in a ring, for pairs within `distance` bits."""

    def __init__(self, distance: int):
        self.distance = distance
        self.segments = 2 * distance + 1
        cuts = [BITS * k // self.segments for k in range(self.segments + 1)]
        self.masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:])]
        # Segments of a chain whose share of the distance is below one bit.
        self.equal = max(1, -(-self.segments // distance) - 1) if distance else self.segments

    def chain(self, start: int, length: int) -> int:
        """Mask of `length` segments from `start` on, as a signed integer."""
        mask = sum(self.masks[(start + k) % self.segments] for k in range(length))
        return mask - (1 << BITS) if mask >> (BITS - 1) else mask

    def keys(self, value: Column) -> Column:
        return F.array(*(F.struct(F.lit(k).alias("start"), value.bitwiseAND(F.lit(self.chain(k, self.equal))).alias("part")) for k in range(self.segments)))

    def within(self, start: Column, differing: Column) -> Column:
        """Whether all chains from `start` keep to their shares of the distance."""
        checks = F.lit(False)
        for k in range(self.segments):
            fits = F.lit(True)
            for length in range(self.equal + 1, self.segments + 1):
                share = self.distance * length // self.segments
                fits = fits & (F.bit_count(differing.bitwiseAND(F.lit(self.chain(k, length)))) <= share)
            checks = F.when(start == k, fits).otherwise(checks)
        return checks


def near_links(values: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct `fingerprint` values of which a
    chain of others, each within `distance` bits of the next, leads to another."""
    ring = Ring(distance)
    keyed = checkpointed(values.select("fingerprint", F.explode(ring.keys(F.col("fingerprint"))).alias("key")))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keyed.join(sizes, "key")
    few = shared.where(F.col("n") <= MOST_COMPARED).groupBy("key").agg(F.sort_array(F.collect_list("fingerprint")).alias("all"))
    one = few.select("key", "all", F.posexplode("all").alias("at", "a"))
    differing = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (
        one.select("key", "a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
        .where(ring.within(F.col("key.start"), differing))
        .where(F.bit_count(differing) <= distance)
        .select("a", "b")
    )
    many = shared.where(F.col("n") > MOST_COMPARED).select("fingerprint").distinct()
    return pairs.unionByName(_through_neighbours(many, distance))


def _through_neighbours(values: DataFrame, distance: int) -> DataFrame:
    """Links between values within `distance` (1 or 2) bits, by way of the
    values that differ from each in one bit or none."""
    if distance > 2:
        raise ValueError("crowded keys are linked exactly for distances up to 2")
    flips = [0, *(1 << k for k in range(BITS - 1)), -(1 << (BITS - 1))]
    near = values.select("fingerprint", F.explode(F.array(*map(F.lit, flips)).cast("array<long>")).alias("flip"))
    near = near.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("via"), (F.col("flip") == 0).alias("own"))
    if distance == 1:  # only through a value that is itself a fingerprint
        return near.where("not own").select(F.col("fingerprint").alias("a"), F.col("via").alias("b")).join(values.select(F.col("fingerprint").alias("b")), "b", "left_semi").select("a", "b")
    least = near.groupBy("via").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("z")).where("a != z")
    return near.join(least.select("via", "a"), "via").where("a != fingerprint").select("a", F.col("fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document; component_id is the
    smallest doc_id of those it is linked to, itself included."""
    marked = checkpointed(fingerprints(docs, shingle_words))
    values = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(near_links(values.select("fingerprint"), distance))
    grouped = checkpointed(values.join(roots, values["fingerprint"] == roots["node"], "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(grouped.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
