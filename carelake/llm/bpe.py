"""Byte-pair encoding and decoding with a published tokenizer definition.

A definition is a JSON file of the `tokenizers` library whose model is BPE.
Texts are cut into words as the definition does, and each distinct word of a
worker's texts is encoded once.

The merges are found through a pair index: every pair of neighbouring symbols
that has a merge rank is listed with all its positions over the distinct words
of a batch. The lowest active rank is applied at all its positions at once, and
only the lists of the neighbouring pairs change. That gives each word the merges
the library gives it, in the same order.

Null texts encode like empty ones, to no ids. Repeated rows give repeated
results, an empty table an empty one, and columns other than the id and the text
are not read.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carelake.llm.batches import ranges, text_slices, texts_of
from carelake.session import ship_package

# Distinct words, and bytes of them, that a worker remembers before it starts afresh.
MOST_WORDS = 400_000
MOST_BYTES = 16 << 20

# The pattern whose matches `latin_words` finds, at a fraction of the library's time.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Printable Latin text; its characters take two bytes at most, in lower case too. Pieces
# between spaces that hold another character are cut by the library.
_VISIBLE = "\x21-\x7e\xa1-\u0239\u023b-\u023d\u023f-\u024f"
LATIN_TEXT = re.compile(f"[\t\n\r \xa0{_VISIBLE}]*")
OTHER_PIECE = re.compile(f"(?<![^ \n])([\t\r\xa0{_VISIBLE}]*+[^ \n\t\r\xa0{_VISIBLE}][^ \n]*)")
TEXT_END = "\x1e"  # a space that no Latin text holds

SPACE, LETTER, DIGIT, OTHER = range(4)
KINDS = np.array([SPACE if chr(c).isspace() else {"L": LETTER, "N": DIGIT}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x800)], np.uint8)


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level
    vocabulary: itself if it is visible, else the next one from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + n) for n, b in enumerate(hidden)}


# Above every rank.
NO_RANK = 1 << 30


class PairIndexMerger:
    """Applies the merges of a BPE model to many distinct words at once."""

    def __init__(self, model: dict):
        vocab: dict[str, int] = model["vocab"]
        self.merges: list[tuple[int, int, int]] = []
        self.rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = (vocab[left], vocab[right])
            self.merges.append((*pair, vocab[left + right]))
            self.rank[pair] = rank

    def encode(self, singles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, given as the ids of their single bytes and the length of
        each, and how many ids each word has."""
        symbols: list[int] = singles.tolist()
        first: list[int] = [0, *np.cumsum(lengths).tolist()]
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        for start, end in zip(first, first[1:]):
            before[start] = after[end - 1] = -1

        rank_of = self.rank.get
        positions: dict[int, list[int]] = defaultdict(list)
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            rank = rank_of(pair)
            if rank is not None and after[i] >= 0:
                positions[rank].append(i)
        active = sorted(positions)
        while active:
            rank = heappop(active)
            left, right, merged = self.merges[rank]
            for i in sorted(positions.pop(rank)):
                j = after[i]
                if symbols[i] != left or j < 0 or symbols[j] != right:
                    continue  # an earlier merge has taken one of the two
                symbols[i], symbols[j] = merged, -1
                after[i] = k = after[j]
                if k >= 0:
                    before[k] = i
                    if (found := rank_of((merged, symbols[k]))) is not None:
                        if found not in positions:
                            heappush(active, found)
                        positions[found].append(i)
                if (h := before[i]) >= 0 and (found := rank_of((symbols[h], merged))) is not None:
                    if found not in positions:
                        heappush(active, found)
                    positions[found].append(h)
        left_over = np.array(symbols, np.int32)
        return left_over[left_over >= 0], np.add.reduceat(left_over >= 0, first[:-1], dtype=np.int64)


class RoundMerger:
    """Applies the merges in rounds: each takes the lowest-ranked pair of every word,
    at all its places in the word, so a few rounds of array operations encode many
    words."""

    def __init__(self, model: dict):
        vocab: dict[str, int] = model["vocab"]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.pairs = pa.array([vocab[a] << 32 | vocab[b] for a, b in merges], pa.int64())
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return pc.index_in(pa.array(left << 32 | right), value_set=self.pairs).fill_null(NO_RANK).to_numpy()

    def encode(self, singles: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbols, word = singles, np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank = self.ranks(symbols[:-1], symbols[1:])
        rank = np.append(np.where(word[:-1] == word[1:], rank, NO_RANK), NO_RANK)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            of_word = np.repeat(lowest, np.diff(np.append(starts, len(word))))
            open_ = of_word < NO_RANK
            done.append((word[~open_], symbols[~open_]))
            symbols, word, rank, of_word = symbols[open_], word[open_], rank[open_], of_word[open_]
            at = np.flatnonzero(rank == of_word)
            # Overlapping places of one pair, as in a run of equal symbols: every second one.
            fresh = np.append(True, np.diff(at) > 1)[: len(at)]
            run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0)) if len(at) else at
            at = at[(np.arange(len(at)) - run_start) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            kept = np.ones(len(symbols), bool)
            kept[at + 1] = False
            place = (np.cumsum(kept) - 1)[at]
            symbols, word, rank = symbols[kept], word[kept], rank[kept]
            touched = np.zeros(len(word) + 1, bool)
            touched[place] = touched[place - 1] = True  # before the first lies the spare last
            changed = np.flatnonzero(touched[:-1])
            rank[changed] = NO_RANK
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        owner, ids = (np.concatenate(parts) for parts in zip(*done)) if done else (np.zeros(0, np.int64),) * 2
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.int32), np.bincount(owner, minlength=len(lengths))


def latin_words(texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """The words of Latin texts in lower case, and how many each text has.

    A word starts where the kind of character changes, and at every digit."""
    raw = TEXT_END.join([*texts, "", "", ""]).lower().encode()
    data = np.frombuffer(raw, np.uint8)
    kinds = np.frombuffer(raw.translate(KINDS[:256].tobytes()), np.uint8).copy()
    pairs = np.flatnonzero(data >= 0xC0)
    kinds[pairs] = kinds[pairs + 1] = KINDS[(data[pairs].astype(np.intp) & 31) << 6 | data[pairs + 1] & 63]
    starts = np.append(True, kinds[1:] != kinds[:-1]) | (kinds == DIGIT)
    starts[pairs + 1] = False

    # An apostrophe on its own takes the letters of 's, 't, 'm, 'd, 're, 've and 'll.
    quotes = np.flatnonzero(data == ord("'"))
    quotes = quotes[starts[quotes] & (kinds[quotes + 1] == LETTER)]
    after, second = data[quotes + 1], data[quotes + 2]
    short = np.isin(after, list(b"stmd"))
    long = np.isin(after.astype(np.int64) << 8 | second, [a << 8 | b for a, b in (b"re", b"ve", b"ll")])
    starts[quotes[short | long] + 1] = False
    starts[quotes[short] + 2] = starts[quotes[long] + 3] = True

    visible = kinds != SPACE
    starts &= visible
    ends = np.flatnonzero(data == ord(TEXT_END))[: len(texts)]
    counts = np.diff(np.searchsorted(np.flatnonzero(starts), ends), prepend=0)
    offsets = np.append(np.flatnonzero(starts[visible]), np.count_nonzero(visible))
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data[visible])]), counts


class TextEncoder:
    """Encodes texts word by word, remembering the words it has met."""

    def __init__(self, definition: str, merger: type[PairIndexMerger] | type[RoundMerger]):
        from tokenizers import Tokenizer

        parsed = json.loads(definition)
        model = parsed["model"]
        self.library = Tokenizer.from_str(definition)
        self.merger = merger(model)
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split if self.special else lambda text: [text]
        symbols = byte_symbols()
        self.bytes_of = {symbol: byte for byte, symbol in symbols.items()}
        word_end = model.get("end_of_word_suffix") or ""
        self.inner, self.last = (np.array([model["vocab"].get(symbols[b] + end, -1) for b in range(256)], np.int64) for end in ("", word_end))
        self.latin = self._cuts_latin_words(parsed)
        self._forget()

    @staticmethod
    def _cuts_latin_words(definition: dict) -> bool:
        """Whether the definition lower-cases texts and cuts them into the words that
        `latin_words` finds, as byte-level symbols."""
        steps = [n["type"] for n in (definition.get("normalizer") or {}).get("normalizers", [])]
        cuts = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
        if steps != ["NFC", "Replace", "Lowercase"] or [c["type"] for c in cuts] != ["Split", "ByteLevel"]:
            return False
        split, level = cuts
        plain = split["behavior"] == "Removed" and split["invert"] and not level["add_prefix_space"] and not level["use_regex"]
        return plain and split["pattern"].get("Regex") == WORD_PATTERN

    def _forget(self) -> None:
        """Special tokens are words of their own, which no other text is cut into."""
        self.known = pa.array([content.encode() for content in self.special], pa.large_binary())
        self.ids = np.fromiter(self.special.values(), np.int32, len(self.special))
        self.starts, self.lengths = np.arange(len(self.special)), np.ones(len(self.special), np.int64)

    def _pieces(self, text: str) -> Iterator[str | list[bytes]]:
        """A text in pieces: Latin ones as they are, others as the words they hold."""
        if self.latin and not any(content in text for content in self.special) and LATIN_TEXT.fullmatch(text):
            yield text
            return
        for part in self.split_special(text):
            if part in self.special:
                yield [part.encode()]
            elif self.latin:  # no word crosses a space
                for n, piece in enumerate(OTHER_PIECE.split(part)):
                    yield self._cut(piece) if n % 2 else piece
            else:
                yield self._cut(part)

    def _cut(self, piece: str) -> list[bytes]:
        """The words that the library cuts a piece into."""
        text = self.library.normalizer.normalize_str(piece)
        cut = self.library.pre_tokenizer.pre_tokenize_str(text) if text else []
        return [bytes(map(self.bytes_of.__getitem__, word)) for word, _ in cut]

    def _words(self, texts: list[str]) -> tuple[pa.LargeBinaryArray, np.ndarray, np.ndarray]:
        """The words of all texts in any order, their places in the order of the texts,
        and the offsets of each text in these."""
        pieces: list[str | list[bytes]] = []
        ends = [0]
        for text in texts:
            pieces += self._pieces(text)
            ends.append(len(pieces))
        latin = np.fromiter((isinstance(piece, str) for piece in pieces), bool, len(pieces))
        found, counts = latin_words([piece for piece in pieces if isinstance(piece, str)])
        others = [piece for piece in pieces if not isinstance(piece, str)]
        sizes, starts = np.zeros((2, len(pieces)), np.int64)
        sizes[latin], sizes[~latin] = counts, [len(words) for words in others]
        starts[latin] = np.cumsum(counts) - counts
        starts[~latin] = len(found) + np.cumsum(sizes[~latin]) - sizes[~latin]
        words = pa.concat_arrays([found, pa.array([word for words in others for word in words], pa.large_binary())])
        return words, ranges(starts, sizes), np.append(0, np.cumsum(sizes))[ends]

    def _learn(self, words: pa.LargeBinaryArray) -> None:
        """Remember new words with their ids."""
        sizes = pc.binary_length(words).to_numpy()
        data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        singles, ends = self.inner[data], np.cumsum(sizes) - 1
        singles[ends] = self.last[data[ends]]
        if singles.min() < 0:
            raise KeyError("the vocabulary lacks a byte of the texts")
        ids, lengths = self.merger.encode(singles, sizes)
        self.known = pa.concat_arrays([self.known, words])
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths, self.ids = np.append(self.lengths, lengths), np.append(self.ids, ids)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts` in one array, and the offsets of each text in it."""
        if len(self.known) > MOST_WORDS or self.known.nbytes > MOST_BYTES:
            self._forget()
        words, order, ends = self._words(texts)
        coded = words.dictionary_encode()
        numbers = pc.index_in(coded.dictionary, value_set=self.known)
        fresh = coded.dictionary.filter(numbers.is_null())
        numbers = numbers.fill_null(-1).to_numpy().copy()
        numbers[numbers < 0] = len(self.known) + np.arange(len(fresh))
        if len(fresh):
            self._learn(fresh)
        codes = numbers[coded.indices.to_numpy()[order]]
        lengths = self.lengths[codes]
        return self.ids[ranges(self.starts[codes], lengths)], np.append(0, np.cumsum(lengths))[ends]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of a Python worker, which serves several tasks."""
    return TextEncoder(definition, PairIndexMerger)


@lru_cache(maxsize=1)
def round_encoder(definition: str) -> TextEncoder:
    """The same ids, merged in rounds over all words."""
    return TextEncoder(definition, RoundMerger)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """`id_col` and `ids`, the token ids of each whole text; with `decoded` also that
    column, the text that the ids stand for.

    `tokenizer` is the path of the definition, read once where this is called.
    """
    text = Path(tokenizer).read_text("utf-8")
    if decoded:
        _require_plain_tokens(text)
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        for part in text_slices(batches, text_col, 2 << 20):
            ids, offsets = encoder.encode(texts_of(part, text_col))
            columns = {id_col: part.column(id_col), "ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))}
            if decoded:
                columns["decoded"] = decoded_texts(ids, offsets, token_strings(definition.value))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {id_type}, ids array<int>" + (", decoded string" if decoded else ""))


@lru_cache(maxsize=1)
def token_strings(definition: str) -> np.ndarray:
    parsed = json.loads(definition)
    vocab = parsed["model"]["vocab"] | {t["content"]: t["id"] for t in parsed["added_tokens"]}
    tokens = np.full(max(vocab.values()) + 1, "", dtype=object)
    tokens[list(vocab.values())] = list(vocab)
    return tokens


def _require_plain_tokens(definition: str) -> None:
    if json.loads(definition).get("decoder") is not None:
        raise ValueError("only definitions without a decoder are supported")


def decoded_texts(ids: np.ndarray, offsets: np.ndarray, tokens: np.ndarray) -> pa.Array:
    """The text of each row's ids as the library decodes them, special tokens
    included: a definition without a decoder of its own joins the tokens by spaces."""
    return pa.array([" ".join(tokens[ids[a:b]]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.string())


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id") -> DataFrame:
    """The rows of `encode` with `decoded`, the text that the ids stand for."""
    text = Path(tokenizer).read_text("utf-8")
    _require_plain_tokens(text)
    ship_package(encoded.sparkSession)
    definition = encoded.sparkSession.sparkContext.broadcast(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_strings(definition.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                column = part.column("ids")
                ends = np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False)), dtype=np.int64)
                decoded = decoded_texts(column.flatten().to_numpy(zero_copy_only=False), np.append(0, ends), tokens)
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "decoded"])

    id_type = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "ids").mapInArrow(run, f"`{id_col}` {id_type}, ids array<int>, decoded string")
