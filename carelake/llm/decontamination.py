"""Documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: a word with a digit, a unit after such a word and a
capitalised word inside a sentence are replaced by typed placeholders, and case
and punctuation go. Windows of template words are matched with those of the
benchmark by a hash join. A document holds an item if it has enough of the item's
windows and fills its placeholders consistently: equal values in the item have
equal values in the document, and different ones different ones. Each window of the
item is compared with one place of the document only, though it may match several.

A capitalised word that starts a sentence may be a name or not. So there are two
templates of each text, and an item is found by either: one keeps such words, the
other takes them for names unless they are common first words.

All of it is DataFrame operations. Windows of the benchmark are sent to all tasks
only while they are few; beyond that the join shuffles.

A window that holds nothing but placeholders, as in a table of numbers, has to match
word by word. An item shorter than a window is one window of all its words. Null and
empty texts hold nothing and are held by nothing. Repeated rows of documents are found
each; repeated items are found under each of their ids. Only ids and texts are read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import checkpointed

WINDOW = 5
# An item of fewer words than a window is looked for in texts as a whole from this
# length on; a shorter one is held only by a text that says nothing else.
LEAST_WORDS = 3
SIMILARITY = 0.8
MOST_BROADCAST_WINDOWS = 1_000_000

UNITS = "mm|cm|m|km|mi|miles?|feet|ft|inch(?:es)?|g|kg|mg|lb|lbs|pounds?|tons?|l|ml|litres?|liters?|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|years?|km/h|mph|percent|dollars?|euros?|cents?|usd|eur"

# Every word with a digit becomes NUMBER, so no other word equals a placeholder.
NUMBER, UNIT, NAME = "0", "0u", "0n"

FIRST_WORDS = "a|an|the|this|that|these|those|there|here|it|its|he|she|they|we|you|i|his|her|their|our|your|my|who|whom|whose|what|which|when|where|why|how|if|is|are|was|were|do|does|did|can|could|will|would|should|has|have|had|in|on|at|of|for|from|to|by|with|as|after|before|during|and|or|but|so|then|each|every|all|some|one|no|not|let|find|solve|calculate|compute|determine|continue|complete|choose|suppose|consider|given|explain|write"


def marked(text: Column) -> Column:
    """The text with placeholders for numbers, units and names inside sentences."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<!\S)(?=\S*\d)\S+", NUMBER)
    text = F.regexp_replace(text, rf"0(?<!\S0)(\s)(?i:{UNITS})(?![^\s.,;:!?)])", rf"0$1{UNIT}")
    return F.regexp_replace(text, r" \p{Lu}(?<=[\p{Ll}0,;] \p{Lu})[\p{L}'’-]*", f" {NAME}")


def with_first_names(text: Column) -> Column:
    """The marked text with placeholders also for names that start a sentence."""
    return F.regexp_replace(text, rf"(?<!\S)[^\p{{L}}\p{{Nd}}\s]*+(?=\p{{Lu}})(?!(?i:{FIRST_WORDS})(?!\p{{L}}))\p{{Lu}}[\p{{L}}'’-]*", NAME)


def template(text: Column) -> Column:
    """The words of a marked text as a template, one for each word of the text."""
    return F.split(F.lower(F.regexp_replace(text, r"[^\p{L}\p{Nd}\s]+", "")), r"\s+")


def plain_words(text: Column) -> Column:
    return F.split(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{Nd}\s.,]+|[.,](?!\d)", "")), r"\s+")


def windows(texts: DataFrame, keep: str, lengths: list[int]) -> DataFrame:
    """(`keep`, _at, _hash, _by_name) of all windows of each of `lengths` words, or one of
    all words if there are fewer; and again, by name, of those that differ in `_named`.

    `texts` has the arrays `_words`, `_named` and `_plain`, equally long. Each word is
    hashed once; the arrays shifted against each other then give a row per place, on
    which the hashes are combined. A window that holds placeholders only says nothing
    by its template, so it is hashed by its plain words.
    """
    arrays = {"w": F.col("_words"), "n": F.col("_named"), "p": F.coalesce("_plain", "_words")}
    hashed = texts.select(keep, F.size("_words").alias("_size"), *(F.transform(words, lambda w: F.xxhash64(w)).alias(c) for c, words in arrays.items()))
    shifted = F.arrays_zip(*(F.slice(c, i + 1, F.greatest("_size", F.lit(0))).alias(f"{c}{i}") for c in arrays for i in range(max(lengths))))
    places = hashed.select(keep, "_size", F.posexplode(shifted).alias("_at", "_of"))
    blank = [F.xxhash64(F.lit(word)) for word in (NUMBER, UNIT, NAME)]

    def window(column: str, length: int) -> Column:
        words, plain = ([F.col(f"_of.{c}{i}") for i in range(length)] for c in (column, "p"))
        only_blanks = reduce(Column.__and__, (word.isNull() | word.isin(*blank) for word in words))
        return F.when(only_blanks, F.xxhash64(F.lit(""), *plain)).otherwise(F.xxhash64(*words))

    found = []
    for length in lengths:
        inside = F.col("_at") <= F.greatest(F.col("_size") - length, F.lit(0))
        differs = reduce(Column.__or__, (~F.col(f"_of.w{i}").eqNullSafe(F.col(f"_of.n{i}")) for i in range(length)))
        found.append(F.struct(F.when(inside, window("w", length)).alias("_hash"), F.lit(False).alias("_by_name")))
        found.append(F.struct(F.when(inside & differs, window("n", length)).alias("_hash"), F.lit(True).alias("_by_name")))
    return places.select(keep, "_at", F.inline(F.array(*found))).where("_hash is not null")


def find_items(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity) for every benchmark item (item_id, text)
    that a document holds; `similarity` is the share of its windows found."""
    items = benchmark.where(F.length(F.trim("text")) > 0).select("item_id", F.trim("text").alias("_text"))
    items = items.select("item_id", marked(F.col("_text")).alias("_marked"), plain_words(F.col("_text")).alias("_item_plain"))
    items = items.withColumn("_named", F.explode(F.array(F.lit(False), F.lit(True)))).select(
        "item_id", "_named", "_item_plain", template(F.when(F.col("_named"), with_first_names(F.col("_marked"))).otherwise(F.col("_marked"))).alias("_words")
    )
    whole = items.select(F.struct("item_id", "_named").alias("_item"), "_words", F.col("_words").alias("_named"), F.col("_item_plain").alias("_plain"))
    size = F.size("_words")
    sizes = items.select("item_id", "_named", F.greatest(size - window + 1, F.lit(1)).alias("_n"), F.when(size.between(LEAST_WORDS, window - 1), size).alias("_short"))
    hashes = windows(whole, "_item", [window]).select("_item.*", F.col("_at").alias("_item_at"), "_hash")
    wanted = checkpointed(hashes.join(sizes, ["item_id", "_named"]))
    lengths = [window, *(r._short for r in wanted.select("_short").where("_short is not null").distinct().collect())]
    known = wanted.select("_hash").distinct()
    if known.count() <= MOST_BROADCAST_WINDOWS:
        known = F.broadcast(known)
    texts = docs.select("doc_id", "text", marked(F.trim("text")).alias("_marked"))
    texts = texts.select("doc_id", "text", template(F.col("_marked")).alias("_words"), with_first_names(F.col("_marked")).alias("_named_text"))
    # The words as they stand are needed only where placeholders follow each other.
    placeholders = rf"0(?<!\S0)(?:[un](?!\S))?[^\s]*(?:\s+[^\s\p{{L}}]*0[un]?[^\s\p{{L}}\d]*(?!\S)){{{min(lengths) - 1}}}"
    short_text = F.size("_words") < window
    plain = F.when(short_text | F.col("_named_text").rlike(placeholders), plain_words(F.trim("text")))
    texts = texts.select("doc_id", "_words", template(F.col("_named_text")).alias("_named"), plain.alias("_plain"))
    hits = checkpointed(windows(texts, "doc_id", lengths).join(known, "_hash", "left_semi"))
    # An item lies in one stretch of a document: its windows keep their distance
    # from the item's start, give or take a few inserted or missing words.
    matched = hits.join(wanted, "_hash").where(F.col("_named") | ~F.col("_by_name")).withColumn("_shift", F.floor((F.col("_at") - F.col("_item_at")) / F.lit(8)))
    near = F.explode(F.array(F.col("_shift"), F.col("_shift") + 1))
    found = (
        matched.select("doc_id", "item_id", "_named", "_n", "_item_at", near.alias("_shift"), (F.col("_at") - F.col("_item_at")).alias("_offset"))
        .groupBy("doc_id", "item_id", "_named", "_shift")
        .agg(F.count_distinct("_item_at").alias("_found"), F.first("_n").alias("_n"), F.collect_set(F.struct("_item_at", "_offset")).alias("_pairs"))
        .where(F.col("_found") >= F.col("_n") * similarity)
    )
    consistent = _consistent(docs, items, checkpointed(found), window)
    return consistent.groupBy("doc_id", "item_id").agg(F.max(F.col("_found") / F.col("_n")).alias("similarity"))


def _consistent(docs: DataFrame, items: DataFrame, found: DataFrame, window: int) -> DataFrame:
    """The candidates whose placeholders are filled consistently."""
    slots = items.withColumn("_slots", F.filter(F.sequence(F.lit(0), F.size("_words") - 1), lambda i: F.col("_words")[i].isin(NUMBER, UNIT, NAME)))
    joined = found.join(slots, ["item_id", "_named"])
    open_slots = joined.where(F.size("_slots") > 0)
    texts = docs.join(open_slots.select("doc_id").distinct(), "doc_id", "left_semi")
    texts = texts.select("doc_id", plain_words(F.trim("text")).alias("_doc_plain"))

    def aligned(offset: Column) -> Column:
        """One match of each of the item's windows, the nearest to `offset`."""
        nearest_first = F.array_sort(F.transform("_pairs", lambda p: F.struct(p["_item_at"].alias("at"), F.abs(p["_offset"] - offset).alias("far"), p["_offset"].alias("offset"))))
        return F.transform(F.array(nearest_first), lambda all: F.filter(all, lambda p, i: (i == 0) | (F.get(all, i - 1)["at"] != p["at"])))[0]

    def values(offset: Column) -> Column:
        def of(pair: Column) -> Column:
            covered = F.filter("_slots", lambda slot: slot.between(pair["at"], pair["at"] + window - 1))
            return F.transform(covered, lambda slot: F.struct(F.col("_item_plain")[slot].alias("item"), F.get("_doc_plain", slot + pair["offset"].cast("int")).alias("doc")))

        return F.array_distinct(F.flatten(F.transform(aligned(offset), of)))

    def one_to_one(values: Column) -> Column:
        return (F.size(F.array_distinct(F.transform(values, lambda v: v["item"]))) == F.size(values)) & (
            F.size(F.array_distinct(F.transform(values, lambda v: v["doc"]))) == F.size(values)
        )

    offsets = F.array_distinct(F.transform("_pairs", lambda p: p["_offset"]))
    fits = F.exists(offsets, lambda offset: F.exists(F.array(values(offset)), one_to_one))
    columns = ["doc_id", "item_id", "_found", "_n"]
    filled = open_slots.join(texts, "doc_id").where(fits)
    return joined.where(F.size("_slots") == 0).select(*columns).unionByName(filled.select(*columns))
