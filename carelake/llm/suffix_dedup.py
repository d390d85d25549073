"""Removal of long strings that occur more than once in a corpus.

Every byte covered by a string of `length` bytes that also starts anywhere else is
removed. Texts are UTF-8 bytes, matches never cross documents, and all strings are
judged on the input.

1. Anchors. In each string of `length` bytes, the shorter part with the smallest
   hash is its anchor. Equal strings have equal anchors, so only the surroundings
   of anchors that occur again matter: the strings around an anchor lie in at most
   2 x length bytes. Neighbouring strings share anchors, so these are few.
2. Equal surroundings are counted by hash. Where they occur twice, all strings in
   them do, and no text moves. That settles the inside of all copies.
3. Different surroundings of one anchor, found at the edges of copies, are compared
   byte by byte in a suffix array of a bounded bucket. Breadth-first backward
   extension on its Burrows-Wheeler transform finds the common prefixes of
   neighbouring suffixes by increasing length and stops at `length`: suffixes not
   separated by then share that much.
4. An anchor with very many different surroundings, such as the edge of a passage
   that countless documents hold, would not fit a bucket. For those the strings
   themselves are counted by hash, which spreads over all tasks.

Null and empty texts have nothing to remove. A row that repeats both id and text is
the same document once more and no repetition of itself; all its copies get the
same result. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from carelake.llm.batches import joined_bytes, ranges, text_slices
from carelake.llm.rolling import PartHashes, mixed
from carelake.session import ship_package, staged_parquet

# Surroundings in one suffix array, and of one anchor before its strings are counted.
BUCKET = 3_000
MOST_COMPARED = 1_000
# Repeated strings of such anchors, 8 bytes each, that are sent to all tasks
# at once, and strings that are counted in one part.
MOST_SENT = 1_000_000
STRINGS_IN_PART = 4_000_000


def anchors(data: np.ndarray, offsets: np.ndarray, length: int, part: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors: the first smallest part of each string. Their positions and
    hashes, and from where to where the strings with that anchor reach."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none.astype(np.uint64), none, none
    hashes = PartHashes(data).all(part)
    bits = np.uint64(len(data).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
    span, width = 1, length - part + 1
    while span < width:  # least of `span` neighbours, doubled up to `width`
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    strings = np.flatnonzero(np.arange(len(least)) + length <= ends)
    at = (least[strings] & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1])[: len(at)])
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return at[first], hashes[at[first]], strings[first], strings[last] + length


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first `depth` symbols at least: by seven symbols
    at first, then by twice as many each time."""
    n, known = len(symbols), 7
    key = np.zeros(n, np.int64)
    for k in range(known):
        key = key * 512
        key[: n - k] += symbols[k:]
    while True:
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
        if known >= depth or rank[order[-1]] == n - 1:
            return order
        key = rank * (n + 1)
        key[: max(0, n - known)] += rank[known:] + 1
        known *= 2


def shared_prefix_groups(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and for each place in it whether the suffix shares fewer
    than `length` symbols with the one before.

    `symbols` ends with a 0 that occurs nowhere else. An interval of the array
    holds all suffixes with one prefix. Extending the prefix by each symbol that
    precedes it gives new intervals; where one ends, neighbours differ after as
    many symbols as the old prefix has. Ends are found in order of that number,
    and an interval whose end is known already leads to nothing new.
    """
    order = suffix_array(symbols, length + 1)
    n = len(symbols)
    before = symbols[order - 1].astype(np.int64)  # the transform
    step = np.empty(n, np.int64)  # where the suffix one symbol longer stands
    step[np.argsort(before, kind="stable")] = np.arange(n)
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    starts, sizes = np.zeros(1, np.int64), np.full(1, n)
    for _ in range(length):
        if not len(starts):
            break
        places = ranges(starts, sizes)
        pair = np.repeat(np.arange(len(starts)), sizes) * 258 + before[places]
        by = np.argsort(pair, kind="stable")
        pair = pair[by]
        first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1]))
        starts, sizes = step[places[by[first]]], np.diff(np.append(first, len(pair)))
        ends = starts + sizes
        new = np.flatnonzero(~parted[ends])
        new = new[np.unique(ends[new], return_index=True)[1]]
        starts, sizes = starts[new], sizes[new]
        parted[ends[new]] = True
    return order, parted[:n]


def repeated_starts(texts: list[bytes], places: np.ndarray, often: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text the starts of strings of `length` bytes that start elsewhere
    too. `places` tells where in the corpus a text begins, so that one place seen
    twice doesn't count; `often` marks texts that occur several times."""
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.append(np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 2, 0)
    symbols[begins + sizes] = 1
    order, parted = shared_prefix_groups(symbols, length)
    owner = np.minimum(np.searchsorted(begins, order, side="right") - 1, len(texts) - 1)
    offset = order - begins[owner]
    whole = offset + length <= sizes[owner]
    group = np.cumsum(parted)[whole]
    owner, offset = owner[whole], offset[whole]
    if not len(group):
        return [np.zeros(0, np.int64)] * len(texts)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    place = places[owner] + offset
    several = (np.minimum.reduceat(place, first) != np.maximum.reduceat(place, first)) | np.logical_or.reduceat(often[owner], first)
    repeated = np.repeat(several, np.diff(np.append(first, len(group))))
    owner, offset = owner[repeated], offset[repeated]
    by = np.argsort(owner, kind="stable")
    return np.split(offset[by], np.searchsorted(owner[by], np.arange(1, len(texts))))


def covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The runs of bytes that strings of `length` at `starts` cover."""
    if not len(starts):
        return []
    starts = np.sort(starts)
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + length).tolist()))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(doc, start, stop): bytes to remove, in spans that may overlap. `docs` are
    (doc, text), where `doc` is a long that tells documents apart."""
    part = max(1, length // 3)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text", 1 << 21):
            data, offsets = joined_bytes(rows, "text")
            at, hashes, start, stop = anchors(data, offsets, length, part)
            owner = np.searchsorted(offsets, at, side="right") - 1
            around = PartHashes(data).of(start, stop) if len(at) else hashes
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc").take(pa.array(owner)),
                    pa.array((start - offsets[owner]).astype(np.int32)),
                    pa.array((stop - start).astype(np.int32)),
                    pa.array((at - start).astype(np.int32)),
                    pa.array(hashes.view(np.int64)),
                    pa.array((around + (at - start).astype(np.uint64)).view(np.int64)),
                ],
                names=["doc", "start", "size", "lead", "anchor", "around"],
            )

    found = staged_parquet(docs.mapInArrow(find, "doc long, start int, size int, lead int, anchor long, around long"), "anchors")
    place = F.struct("doc", "start", "size", "lead")
    kinds = found.groupBy("anchor", "around").agg(F.min(place).alias("place"), (F.min(place) != F.max(place)).alias("often"))
    several = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("often").alias("any")).where("n > 1 OR any")
    kinds = staged_parquet(kinds.join(several.drop("any"), "anchor"), "surroundings")
    inside = found.join(kinds.where("often").select("anchor", "around"), ["anchor", "around"]).select("doc", "start", (F.col("start") + F.col("size")).alias("stop"))

    # The different surroundings of one anchor, with their bytes.
    edges = kinds.where("n > 1").select("place.*", "anchor", "often", "n")
    wanted = edges.groupBy("doc").agg(F.collect_list(F.struct("start", "size", "lead", "anchor", "often", "n")).alias("edges"))
    held = docs.join(wanted, "doc").select("doc", F.col("text").cast("binary").alias("bytes"), F.explode("edges").alias("edge"))
    held = staged_parquet(held.select("doc", "edge.*", F.substring("bytes", F.col("edge.start") + 1, F.col("edge.size")).alias("bytes")), "edges")
    held = _alike(held, length, length - part)
    n_buckets = held.where(F.col("n") <= MOST_COMPARED).count() // BUCKET + 1

    def compare(rows: pa.Table) -> pa.Table:
        doc, start = rows["doc"].to_numpy(), rows["start"].to_numpy()
        places = (np.unique(doc, return_inverse=True)[1].astype(np.int64) << 32) + start
        starts = repeated_starts(rows["bytes"].to_pylist(), places, rows["often"].to_numpy(), length)
        spans = [(d, s + a, s + b) for d, s, some in zip(doc.tolist(), start.tolist(), starts) for a, b in covered(some, length)]
        return pa.table({name: pa.array([s[k] for s in spans], kind) for k, (name, kind) in enumerate((("doc", pa.int64()), ("start", pa.int32()), ("stop", pa.int32())))})

    few = held.where(F.col("n") <= MOST_COMPARED).withColumn("bucket", F.pmod("anchor", F.lit(n_buckets)))
    compared = few.groupBy("bucket").applyInArrow(compare, "doc long, start int, stop int")
    return inside.unionByName(compared).unionByName(_counted(held.where(F.col("n") > MOST_COMPARED), length))


def _alike(held: DataFrame, length: int, reach: int) -> DataFrame:
    """The rows of `held` that can share a string of `length` bytes with another.

    The strings around an anchor start up to `reach` bytes before it. All that
    start in one quarter of that distance have a middle in common, so only rows
    with an equal middle elsewhere can share any of them.
    """
    step = reach // 4 + 1
    middles = []
    for start in range(0, reach + 1, step):
        first, size = F.col("lead") - start, length - step + 1
        inside = (first >= 0) & (first + size <= F.col("size"))
        middles.append(F.when(inside, F.xxhash64(F.lit(start), F.substring("bytes", first + 1, F.lit(size)))))
    row = ("doc", "start", "anchor")
    cut = held.select(*row, "often", F.explode(F.array_compact(F.array(*middles))).alias("middle"))
    place = F.struct("doc", "start")
    again = cut.groupBy("anchor", "middle").agg((F.max("often") | (F.min(place) != F.max(place))).alias("again")).where("again")
    return staged_parquet(held.join(cut.join(again, ["anchor", "middle"]).select(*row).distinct(), [*row]), "alike")


def _strings(rows: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of `length` bytes in the column `bytes`: the row of each, its
    start in the row's bytes, and its hash."""
    texts = rows.column("bytes").to_pylist()
    sizes = np.array([len(text) for text in texts])
    begins = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - length + 1, 0)
    at, owner = ranges(begins, counts), np.repeat(np.arange(len(sizes)), counts)
    hashes = PartHashes(np.frombuffer(b"".join(texts), np.uint8)).of(at, at + length)
    return owner, at - begins[owner], hashes.view(np.int64)


def _counted(held: DataFrame, length: int) -> DataFrame:
    """Spans of the repeated strings in `held`, found by counting all strings.

    Tasks send the hashes of their strings in packs, one for each part of the
    hashes' range. Passages that many documents share have few distinct strings,
    so the repeated ones are then sent to all tasks, in several turns if needed.
    """
    held = held.select("doc", "start", "often", "bytes")
    n_parts = held.count() * length // STRINGS_IN_PART + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "bytes", 1 << 20):
            owner, start, strings = _strings(rows, length)
            doc = rows.column("doc").to_numpy()[owner].view(np.uint64)
            place = mixed(doc + (start + rows.column("start").to_numpy()[owner]).astype(np.uint64))
            often = rows.column("often").to_numpy(zero_copy_only=False)[owner]
            strings, place = np.append(strings, strings[often]), np.append(place, ~place[often])  # a second place
            part = strings % n_parts
            by = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[by], np.arange(n_parts + 1))
            packs = [(k, by[a:b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([k for k, _ in packs], pa.int64()),
                    "strings": pa.array([strings[at].tobytes() for _, at in packs], pa.binary()),
                    "places": pa.array([place[at].tobytes() for _, at in packs], pa.binary()),
                }
            )

    def count(packs: pa.Table) -> pa.Table:
        strings, places = (np.frombuffer(b"".join(packs[c].to_pylist()), kind) for c, kind in (("strings", np.int64), ("places", np.uint64)))
        by = np.argsort(strings)
        strings, places = strings[by], places[by]
        first = np.flatnonzero(np.append(True, strings[1:] != strings[:-1])[: len(strings)])
        again = np.minimum.reduceat(places, first) != np.maximum.reduceat(places, first)
        return pa.table({"string": strings[first[again]]})

    packed = held.mapInArrow(pack, "part long, strings binary, places binary")
    repeated = staged_parquet(packed.groupBy("part").applyInArrow(count, "string long"), "repeated")
    n_turns = repeated.count() // MOST_SENT + 1
    spans = held.select("doc", "start", F.col("start").alias("stop")).limit(0)
    for turn in range(n_turns):
        sent = repeated.where(F.pmod("string", F.lit(n_turns)) == turn).collect()
        spans = spans.unionByName(_covered_by(held, np.sort(np.array([row[0] for row in sent], np.int64)), length))
    return spans


def _covered_by(held: DataFrame, strings: np.ndarray, length: int) -> DataFrame:
    """The spans that the given strings cover in `held`."""
    known = held.sparkSession.sparkContext.broadcast(strings)

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "bytes", 1 << 18):
            owner, start, hashes = _strings(rows, length)
            again = np.isin(hashes, known.value)
            owner, start = owner[again], start[again]
            origin = rows.column("start").to_pylist()
            cuts = np.searchsorted(owner, np.arange(rows.num_rows + 1))
            spans = [(i, origin[i] + a, origin[i] + b) for i in range(rows.num_rows) for a, b in covered(start[cuts[i] : cuts[i + 1]], length)]
            docs = rows.column("doc").take(pa.array([s[0] for s in spans], pa.int64()))
            yield pa.RecordBatch.from_arrays([docs, *(pa.array([s[k] for s in spans], pa.int32()) for k in (1, 2))], names=["doc", "start", "stop"])

    return held.mapInArrow(cover, "doc long, start int, stop int")


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, n_bytes, removed, kept, document) of every document: `removed` are
    the runs of bytes taken out, as (start, stop), `kept` the bytes that remain,
    and `document` all other columns of the row."""
    ship_package(docs.sparkSession)
    others = F.struct(*(docs[c] for c in docs.columns if c not in ("doc_id", "text")))
    told = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), others.alias("document")).withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(told.select("doc", "text"), length)
    gathered = spans.groupBy("doc").agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            removed, kept = [], []
            for text, spans in zip(rows.column("text").to_pylist(), rows.column("spans").to_pylist()):
                runs: list[list[int]] = []
                for span in spans or []:
                    if runs and span["start"] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span["stop"])
                    else:
                        runs.append([span["start"], span["stop"]])
                data = text.encode()
                edges = [0, *(edge for run in runs for edge in run), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "stop": b} for a, b in runs])
            runs_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            sizes = pa.array([len(k) + sum(r["stop"] - r["start"] for r in runs) for k, runs in zip(kept, removed)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), sizes, pa.array(removed, runs_type), pa.array(kept, pa.binary()), rows.column("document")],
                names=["doc_id", "n_bytes", "removed", "kept", "document"],
            )

    rows = told.join(gathered, "doc", "left").select("doc_id", "text", "spans", "document")
    return rows.mapInArrow(
        cut,
        StructType([
            docs.schema["doc_id"],
            StructField("n_bytes", LongType()),
            StructField("removed", ArrayType(StructType([StructField("start", IntegerType()), StructField("stop", IntegerType())]))),
            StructField("kept", BinaryType()),
            StructField("document", told.schema["document"].dataType),
        ]),
    )
