"""A toxicity score for whole texts, from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts
and digits that stand for letters replaced, so that disguised words meet
the lexicon. An Aho-Corasick automaton then finds all entries in one pass. An
entry counts at the start of a word and not inside an exception phrase, the
strongest one if several overlap. The sum of the weights, divided by the text's
length in words, gives the score through a calibration on labelled texts.

The lexicon holds some general insults and what labelled texts add: word starts
that toxic texts have and others hardly ever have. No other property of a
document counts.

Null and empty texts score as texts without a match. Repeated rows get equal
scores. Without labelled rows the general entries alone decide. Only the id and
the text are read.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import learning
from carelake.llm.batches import text_slices, texts_of
from carelake.session import checkpointed, ship_package

# General insults with their weights, and phrases in which they are none.
INSULTS = {
    "idiot": 3.0, "moron": 3.0, "stupid": 2.5, "scum": 3.0, "worthless": 2.0, "pathetic": 2.0,
    "disgusting": 2.0, "loser": 2.5, "trash": 1.5, "clown": 1.5, "imbecile": 3.0, "bastard": 3.0,
}
EXCEPTIONS = (
    "trash can", "trash cans", "trash bin", "trash bins", "trash bag", "trash bags", "trash collection", "trash compactor",
    "clown fish", "circus clown", "class clown", "worthless bond", "worthless bonds", "worthless check", "worthless stock",
    "pathetic fallacy", "loser bracket", "loser pays", "scum line", "pond scum", "soap scum", "bastard file", "bastard sword",
)

# Letters of other scripts that look like Latin ones, and digits and signs that stand for letters.
LOOK_ALIKES = dict(zip("авекмнорстухіјѕԁԛԝɡοαερτυνκιχ", "abekmhopctyxijsdqwgoaeptuvkix"))
DIGITS = dict(zip("013457@$", "oieast" + "as"))

MOST_ENTRIES = 5000
LEAST_TOXIC_TEXTS = 4
LEAST_TOXIC_SHARE = 0.015
LEAST_WEIGHT = 1.5
START_LENGTHS = (3, 4, 5, 6, 7)
DEFAULT_KNOTS = (np.array([0.0, 0.3]), np.array([0.0, 1.0]))


def folding_table() -> dict[int, str | None]:
    """Accents stay, as they tell words of other languages apart."""
    wide = {code: chr(code - 0xFEE0) for code in range(0xFF01, 0xFF5F)}
    invisible = {code: None for code in (0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF)}
    return wide | invisible | {ord(c): to for c, to in (LOOK_ALIKES | DIGITS).items()}


FOLDING = folding_table()
NO_WORD = re.compile(r"[\W_]+")

# The same folding for texts of one byte per character, which most are.
LATIN_FOLDING = bytes(
    ord(NO_WORD.sub(" ", chr(code).translate(FOLDING) or " ")) if code != 0xAD else 0x20 for code in range(256)
)


def folded(text: str) -> str:
    """The folded words of a text, with one space before each."""
    lower = text.lower().replace("\xad", "")
    try:
        plain = lower.encode("latin-1").translate(LATIN_FOLDING).decode("latin-1")
    except UnicodeEncodeError:
        plain = NO_WORD.sub(" ", lower.translate(FOLDING))
    return " " + " ".join(plain.split())


def starts(text: str) -> set[str]:
    """The word starts of a text, each with a leading space."""
    words = set(folded(text).split())
    return {" " + word[:n] for word in words for n in START_LENGTHS if len(word) >= n}


def learn_entries(labelled: DataFrame, most: int = MOST_ENTRIES) -> dict[str, float]:
    """Entries and weights from (text, label) rows, the `most` frequent in toxic texts.

    A weight is the logarithm of how much oftener toxic texts hold the word
    start than others do. A longer start stays only where it tells
    clearly more than the shorter ones in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic: Counter = Counter()
        clean: Counter = Counter()
        for part in text_slices(batches, "text"):
            for text, label in zip(texts_of(part, "text"), part.column("label").to_pylist()):
                (toxic if label else clean).update(starts(text))
        both = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_pydict({"entry": pa.array(both, pa.string()), "toxic": [toxic[e] for e in both], "clean": [clean[e] for e in both]})

    n = {row["label"]: row["n"] for row in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not n.get(1.0) or not n.get(0.0):
        return {}
    share = n[1.0] / n[0.0]
    expected = (F.col("clean") + 0.5) * share
    found = (
        labelled.mapInArrow(run, "entry string, toxic long, clean long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= max(LEAST_TOXIC_TEXTS, LEAST_TOXIC_SHARE * n[1.0]))
        .select("entry", "toxic", F.log((F.col("toxic") + 0.5 * share) / expected).alias("weight"))
        .where(F.col("weight") > LEAST_WEIGHT)
        .orderBy(F.desc("toxic"), "entry")
        .limit(most)
        .collect()
    )
    entries: dict[str, float] = {}
    for row in sorted(found, key=lambda row: len(row["entry"])):
        entry, weight = row["entry"], min(row["weight"], 4.0)
        if weight > 0.5 + max((entries.get(entry[:k], 0.0) for k in range(2, len(entry))), default=0.0):
            entries[entry] = weight
    return entries


def automaton(entries: dict[str, float], exceptions: tuple[str, ...] = EXCEPTIONS) -> ahocorasick.Automaton:
    """Finds the entries at word starts, and whole exception phrases."""
    found = ahocorasick.Automaton()
    for entry, weight in entries.items():
        found.add_word(entry, (len(entry), weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
    found.make_automaton()
    return found


def density(text: str, entries: ahocorasick.Automaton) -> float:
    """Weight of all matches over the square root of the number of words: long texts
    need more matches, but not in proportion. Of the entries that start at one word the
    strongest counts, and none that starts inside an exception phrase."""
    plain = folded(text) + " "
    weights: dict[int, float] = {}
    excepted: list[range] = []
    for end, (length, weight) in entries.iter(plain):
        start = end - length + 1
        if weight:
            weights[start] = max(weight, weights.get(start, 0.0))
        else:
            excepted.append(range(start, end))
    total = sum(weight for start, weight in weights.items() if not any(start in phrase for phrase in excepted))
    return total / math.sqrt(plain.count(" ")) if total else 0.0


def densities(rows: DataFrame, entries: dict[str, float], keep: str) -> DataFrame:
    """`keep` and `raw`, the density of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = automaton(entries)
        for part in text_slices(batches, "text"):
            raw = [density(text, finder) for text in texts_of(part, "text")]
            yield pa.RecordBatch.from_arrays([part.column(keep), pa.array(raw, pa.float64())], names=[keep, "raw"])

    return rows.select(keep, "text").mapInArrow(run, f"{keep} {rows.schema[keep].dataType.simpleString()}, raw double")


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every document; `labels` are (doc_id, label 0 or 1) rows to
    learn from, at most `learning.MOST_LABELLED` or so. They are sent to all tasks, so
    that labelled texts are read where they lie and none is moved or stored."""
    ship_package(docs.sparkSession)
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash"))
    # Of equal texts with equal labels one counts.
    once = hashed.select("doc_id", "_hash").join(F.broadcast(labels), "doc_id").groupBy("_hash", "label").agg(F.min("doc_id").alias("doc_id"))
    once = checkpointed(once)
    labelled = hashed.join(F.broadcast(once), ["doc_id", "_hash"]).select("text", "label")
    entries = {" " + word: weight for word, weight in INSULTS.items()} | learn_entries(labelled)
    knots = learning.isotonic(densities(labelled, entries, "label"), 0.0, 8.0)
    if len(knots[0]) < 2:
        knots = DEFAULT_KNOTS

    @F.pandas_udf("double")
    def calibrated(raw: pd.Series) -> pd.Series:
        return pd.Series(np.clip(np.interp(raw, *knots), 0, 1))

    return densities(docs, entries, "doc_id").select("doc_id", calibrated("raw").alias("score"))
