"""Near-duplicate vectors within each label, by sign hashing and exact cosines.

Random hyperplanes cut the space; the sides a vector lies on are its key in a hash
table, and several tables with hyperplanes of their own make up for near vectors
that one of them parts. The number of bits follows the largest label, so that
buckets stay small, and the number of tables follows the bits, so that a pair at
the least cosine shares a bucket with the same chance at every size.

Vectors that share a bucket are compared in blocks, as products of matrices in
double precision. A pair counts in the first table that brings it together, which
the keys of both tell. A block returns each vector's number of links and one link
to the first vector of its group, never all pairs; connected components join the
groups. Equal vectors of a label are compared once, with their number. A bucket
that holds more rows than a block is dealt out to blocks that meet pairwise.

Vectors that are null, zero, or hold a null, infinite or undefined component, and
rows without an id or a label, link with nothing. Vectors of different length are
never linked. Rows that repeat an id are vectors of their own. Other columns are not
read. An empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.components import components
from carelake.llm.neighbours import usable
from carelake.session import checkpointed, ship_package

LEAST_BITS, MOST_BITS = 6, 30
BUCKET_ROWS = 1024
BLOCK_ROWS = 2048
PACK_ROWS = 16_384
STRIP_ROWS = 128

# Chance that a pair at exactly the least cosine shares a bucket of some table.
RECALL = 0.999


def tables_needed(bits: int, cosine: float) -> int:
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - RECALL) / math.log(1 - together)) if together < 1 else 1


def sign_keys(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One key per vector and table: its side of each of the table's hyperplanes."""
    planes = np.random.default_rng(12).normal(size=(vectors.shape[1], tables * bits))
    sides = (vectors @ planes >= 0).reshape(len(vectors), tables, bits)
    return sides @ (1 << np.arange(bits))


def groups_of(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row it is connected to."""
    first = np.full(len(linked), -1)
    for row in np.flatnonzero(linked.any(axis=1)):
        reached = np.array([row] if first[row] < 0 else [], int)
        while len(reached):
            first[reached] = row
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def links_in_bucket(vectors: np.ndarray, copies: np.ndarray, keys: np.ndarray, table: int, part: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's links that no earlier table has counted, and `groups_of` all
    links. With `part`, only vectors of different parts are compared."""
    n = len(vectors)
    counts, linked = np.zeros(n, np.int64), np.zeros((n, n), bool)
    lengths = np.sqrt((vectors**2).sum(axis=1))
    for start in range(0, n, STRIP_ROWS):
        strip = np.arange(start, min(n, start + STRIP_ROWS))
        near = vectors[strip] @ vectors.T / (lengths[strip, None] * lengths) >= cosine
        near[np.arange(len(strip)), strip] = False
        if part is not None:
            near &= part[strip, None] != part
        linked[strip] = near
        a, b = np.nonzero(near)
        fresh = ~(keys[strip[a], :table] == keys[b, :table]).any(axis=1)
        counts[strip] += np.bincount(a[fresh], weights=copies[b[fresh]], minlength=len(strip)).astype(np.int64)
    return counts, groups_of(linked | linked.T)


def near_duplicates(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of (vec_id, embedding, label):
    the other vectors of its label at `cosine` or more, and the smallest id that
    such links reach from it."""
    ship_package(vectors.sparkSession)
    takes_part = usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    content = F.when(takes_part, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"), F.size("embedding").alias("length")))
    rows = vectors.select("vec_id", "label", "embedding", content.alias("content"))
    unique = rows.where("content is not null").groupBy("label", "content", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    largest = unique.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    bits = min(MOST_BITS, max(LEAST_BITS, math.ceil(math.log2(max(1, largest) / BUCKET_ROWS))))
    tables = tables_needed(bits, cosine)

    @F.pandas_udf("array<int>")
    def keys_of(embeddings: pd.Series) -> pd.Series:
        keys = pd.Series(index=embeddings.index, dtype=object)
        for _, same_length in embeddings.groupby(embeddings.map(len)):
            keys[same_length.index] = list(sign_keys(np.stack(same_length).astype(np.float64), bits, tables).astype(np.int32))
        return keys

    hashed = checkpointed(unique.withColumn("keys", keys_of("embedding")))
    found = checkpointed(_compared(hashed, hashed.count() * tables, cosine))
    roots = components(found.select(F.col("id").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "id")
    classes = hashed.select("label", "content", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(roots, "id", "left")
    return rows.drop("embedding").join(classes, ["label", "content"], "left").select(
        "vec_id",
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "id", "vec_id").alias("component_id"),
    )


def _compared(hashed: DataFrame, n_keys: int, cosine: float) -> DataFrame:
    """(id, links, first) of every vector with links, once per block that found some."""
    bucket = ["label", "length", "table", "key"]
    placed = hashed.select("id", "copies", "embedding", "keys", "label", F.col("content.length").alias("length"), F.posexplode("keys").alias("table", "key"))
    crowded = placed.groupBy(*bucket).count().where(F.col("count") > BLOCK_ROWS).withColumn("parts", F.ceil(F.col("count") / BLOCK_ROWS).cast("int")).drop("count")
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    met = F.explode(F.sequence(F.lit(0), parts - 1))
    dealt = placed.join(crowded, bucket, "left").withColumn("part", part).withColumn("met", met)
    dealt = dealt.withColumn("low", F.least("part", "met")).withColumn("high", F.greatest("part", "met"))
    place = [*bucket, "low", "high"]
    packs = n_keys // PACK_ROWS + 1
    pack = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64(*bucket), F.lit(packs))).otherwise(F.xxhash64(*place))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        where = rows.select(place).to_pandas()
        ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "part"))
        keys = rows["keys"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        out = [(np.zeros(0, np.int64),) * 3]
        for (_, _, table, _, low, high), at in where.groupby(place).indices.items():
            if len(at) < 2:
                continue
            vectors = np.stack(rows["embedding"].take(pa.array(at)).to_numpy()).astype(np.float64)
            links, first = links_in_bucket(vectors, copies[at], keys[at], table, None if low == high else part[at], cosine)
            linked = first >= 0
            out.append((ids[at][linked], links[linked], ids[at][first[linked]]))
        return pa.table({name: np.concatenate(parts) for name, parts in zip(("id", "links", "first"), zip(*out))})

    return dealt.select(*place, "part", "id", "copies", "embedding", "keys", pack.alias("pack")).groupBy("pack").applyInArrow(lambda rows: compare(rows), "id long, links long, first long")
