"""A quality score for whole texts, learnt from labelled documents.

A text is described by counts over its bytes: kinds of characters, words, lines,
and how they follow each other. Random Fourier features of these statistics
approximate a Gaussian kernel, ridge regression fits the labels on them from sums
made per partition, and isotonic regression turns its values into the share of
good documents among labelled ones with such a value.

Null and empty texts have the statistics of an empty text and get a score like
any other. Repeated rows get equal scores. Without any labelled row every text
scores 1. Only the id and the text are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm import learning
from carelake.llm.batches import joined_bytes, text_slices
from carelake.session import checkpointed, ship_package

# Kinds of bytes; a text's statistics are its shares of each and of some pairs.
KINDS = ("lower", "upper", "digit", "space", "line", "stop", "shout", "sign", "lead", "rest")


def byte_kinds() -> np.ndarray:
    table = np.full(256, KINDS.index("sign"), np.uint8)
    for kind, chars in {
        "lower": "abcdefghijklmnopqrstuvwxyz",
        "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "digit": "0123456789",
        "space": " \t\r",
        "line": "\n",
        "stop": ".,;:'\"-()",
        "shout": "!?",
    }.items():
        table[[ord(c) for c in chars]] = KINDS.index(kind)
    table[0x80:0xC0] = KINDS.index("rest")
    table[0xC0:] = KINDS.index("lead")
    return table


BYTE_KINDS = byte_kinds()


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: its length, and how often each kind of byte follows
    each other kind, as shares of the text and on a logarithmic scale."""
    n, kinds = len(offsets) - 1, len(KINDS)
    lengths = np.diff(offsets)
    kind = BYTE_KINDS[data].astype(np.int64)
    before = np.append(KINDS.index("line"), kind[:-1])
    filled = offsets[:-1][lengths > 0]
    before[filled] = KINDS.index("line")  # a text starts like a line
    owner = np.repeat(np.arange(n, dtype=np.int64), lengths)
    pairs = np.bincount((owner * kinds + before) * kinds + kind, minlength=n * kinds * kinds).reshape(n, kinds * kinds)
    single = pairs.reshape(n, kinds, kinds).sum(axis=1)
    shares = np.concatenate([single, pairs], axis=1) / np.maximum(lengths, 1)[:, None]
    return np.concatenate([np.log1p(lengths)[:, None] / 4, np.log1p(200 * shares)], axis=1)


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, stats) of every document."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text", 2 << 20):
            stats = statistics(*joined_bytes(part, "text")).astype(np.float32)
            column = pa.ListArray.from_arrays(pa.array(np.arange(len(stats) + 1) * stats.shape[1], pa.int32()), pa.array(stats.ravel()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), column], names=["doc_id", "stats"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, stats array<float>")


@dataclass
class QualityModel:
    """Random features, ridge weights, and the knots of the calibration."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = (stats - self.centre) / self.scale
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([waves, np.ones((len(z), 1))], axis=1)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.round(np.clip(np.interp(self.raw(stats), *self.knots), 0, 1), 12)  # equal texts, equal scores


def stacked(batch: pd.DataFrame) -> np.ndarray:
    return np.stack(batch["stats"].to_numpy()).astype(np.float64)


def fit(described: DataFrame, labels: DataFrame, n_features: int = 384, width: float = 2.0, penalty: float = 1e-3, seed: int = 7) -> QualityModel | None:
    """Learn from the labelled rows of `described` (doc_id, stats); None if there
    are none. `width` is the kernel's, in units of the typical distance."""
    rows = checkpointed(described.join(labels, "doc_id").select("stats", "label"))

    def first_and_square(batch: pd.DataFrame) -> np.ndarray:
        stats = stacked(batch)
        return np.concatenate([stats, np.ones((len(stats), 1))], axis=1)

    moments, _, n = learning.normal_equations(rows, first_and_square)
    if not n:
        return None
    centre = moments[-1, :-1] / n
    spread = np.sqrt(np.maximum(np.diag(moments)[:-1] / n - centre**2, 0))
    rng = np.random.default_rng(seed)
    size = len(centre)
    model = QualityModel(
        centre,
        np.maximum(spread, 0.05),
        rng.normal(size=(size, n_features)) / (width * np.sqrt(size)),
        rng.uniform(0, 2 * np.pi, n_features),
        np.zeros(n_features + 1),
        (np.zeros(1), np.zeros(1)),
    )
    xx, xy, _ = learning.normal_equations(rows, lambda batch: model.features(stacked(batch)))
    model.weights = np.linalg.solve(xx + penalty * n * np.diag(np.append(np.full(n_features, 1 / n_features), 0)) + 1e-9 * np.eye(len(xy)), xy)

    def raw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"raw": model.raw(stacked(batch)), "label": batch["label"]})

    model.knots = learning.isotonic(rows.mapInPandas(raw, "raw double, label double"), -0.5, 1.5)
    return model


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score) of every document; `labels` are (doc_id, label 0 or 1)
    rows to learn from."""
    described = checkpointed(text_statistics(docs))
    model = fit(described, labels)
    if model is None:
        return described.select("doc_id", F.lit(1.0).alias("score"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(stacked(batch))})

    return described.mapInPandas(run, f"doc_id {described.schema['doc_id'].dataType.simpleString()}, score double")
