"""Conversations as training text, with typed content parts and a loss mask.

A turn's content is an array of parts, each a text or a reference to an image, a
recording or a document. A visitor has one rule per kind of part: texts are
escaped and kept, every other part becomes a placeholder in its place, its
reference goes to the turn's attachments, and the tokens that a model will see
instead of the placeholder are counted.

Turns are formatted one by one, so no step holds a conversation: the formatted
turns of a conversation in their order are its text. Between turns nothing is
added, and each carries the span of its own text that training learns from.

Control strings start with `<|`. Inside contents and roles a `<` that precedes
`|` gets a backslash between the two, and one more if there are some already, so
contents can neither end a turn nor lose a character.

Null roles, contents, parts and texts count as empty. Turns with equal numbers
follow each other by role and text, null numbers come first, and repeated rows
are repeated turns. Other columns are not read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import ship_package

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

# Tokens that stand for one unit of an attachment: an image tile, a second of
# sound, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}

PART = "struct<kind:string,text:string,uri:string,units:int>"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A turn's content that is one text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(0).alias("units")))


def visit(part: Column) -> tuple[Column, Column]:
    """What a part adds to the text, and the tokens it expands to (0 for text)."""
    shown, tokens = F.coalesce(escaped(part["text"]), F.lit("")), F.lit(0)
    for kind, each in UNIT_TOKENS.items():
        shown = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
        tokens = F.when(part["kind"] == kind, F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1)) * each).otherwise(tokens)
    return shown, tokens


def format_turns(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Rows of (conv_id, turn, role, content), content an array of parts, as one
    row per turn: `formatted`; `loss_start` and `loss_end`, the characters of it
    that training learns from (equal if none); `attachments` in their order with
    their expanded tokens."""
    content = F.coalesce(F.col("content"), F.array().cast(f"array<{PART}>"))
    attached = F.filter(content, lambda part: part["kind"].isin(*UNIT_TOKENS))
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN_START), F.replace(F.replace(escaped(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("\n"))
    return turns.select(
        "conv_id",
        "turn",
        head.alias("_head"),
        F.array_join(F.transform(content, lambda part: visit(part)[0]), "").alias("_body"),
        (role == learn_from).alias("_learn"),
        F.transform(attached, lambda part: F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), visit(part)[1].alias("tokens"))).alias("attachments"),
    ).select(
        "conv_id",
        "turn",
        F.concat("_head", "_body", F.lit(TURN_END + "\n")).alias("formatted"),
        F.length("_head").alias("loss_start"),
        (F.length("_head") + F.when(F.col("_learn"), F.length("_body")).otherwise(0)).alias("loss_end"),
        "attachments",
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """The role and text of every formatted turn, and the text under its loss
    mask, with escapes undone."""
    pattern = rf"(?s)^{TURN_START}([^\n]*)\n(.*){TURN_END}\n$".replace("|", r"\|")
    header, body = (F.regexp_extract("formatted", pattern, group) for group in (1, 2))
    role = F.replace(F.replace(header, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    masked = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return formatted.select(
        "conv_id",
        "turn",
        unescaped(role).alias("role"),
        unescaped(body).alias("text"),
        unescaped(masked).alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation of `read_turns`: its turns, SHA-256 over role, line
    break, text and line break of each, and length and SHA-256 of all that
    training learns from.

    A digest needs the texts in one order, so a conversation's turns meet in one
    task; they stream through it, sorted, and only the digest's state is held.
    """
    ship_package(turns.sparkSession)
    columns = ["conv_id", "role", "text", "learned", "formatted_chars"]
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = ConversationDigest(None)
        done: list[tuple] = []
        schema = None
        for batch in batches:
            schema = pa.schema([batch.schema.field("conv_id"), *OUT_FIELDS])
            for conv, role, text, learned, chars in zip(*(batch.column(c).to_pylist() for c in columns)):
                if digest.n_turns and conv != digest.conv_id:
                    done.append(digest.row())
                    digest = ConversationDigest(conv)
                digest.conv_id = conv
                digest.add(role, text, learned, chars)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
                done = []
        if digest.n_turns:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(digest.row(), schema)], schema=schema)

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select(*columns).mapInArrow(
        run,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


OUT_FIELDS = [
    pa.field("n_turns", pa.int64()),
    pa.field("turns_sha256", pa.string()),
    pa.field("loss_chars", pa.int64()),
    pa.field("loss_sha256", pa.string()),
    pa.field("formatted_chars", pa.int64()),
]


class ConversationDigest:
    """Running digests of one conversation."""

    def __init__(self, conv_id: object):
        self.conv_id, self.n_turns, self.loss_chars, self.formatted_chars = conv_id, 0, 0, 0
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, learned: str, formatted_chars: int) -> None:
        self.n_turns += 1
        self.turns.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.formatted_chars += formatted_chars

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars
