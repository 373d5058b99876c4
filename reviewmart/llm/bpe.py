"""Byte-pair encoding and decoding with word-end vocabularies.

Reads a ``tokenizers`` JSON file whose model is BPE with an end-of-word suffix, whose
normaliser composes (NFC) and lower-cases, and whose pre-tokeniser drops white space.
Within a word, neighbouring symbols are held in a doubly linked list and the possible
merges in a priority queue ordered by rank, then position; entries whose symbols have
changed since they were queued are skipped. Decoding joins the vocabulary's strings with
single spaces, as the library does for a file that names no decoder.

White space never belongs to a token, so texts are cut at white space and each distinct
piece is encoded once per task, in a memory of bounded size.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os
import re
import struct
import unicodedata

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from reviewmart.llm.tables import in_slices, read_table

#: Words, and pieces between white space, that a task remembers before it starts anew.
MAX_REMEMBERED = 150_000
#: Texts whose tokens are held before they are handed on.
TEXTS_AT_ONCE = 500

# The white space of Unicode's White_Space property.
_SOLID = re.compile("[^\t-\r \x85\xa0  -     　]+")

# Letters, digits and capitals of Unicode 16 and 17 as the ``tokenizers`` library takes them, where
# Python's own tables may be older. Its letters and digits end with Unicode 16, its capitals with 17.
NEWER_LETTERS = """1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B 1138E
11390-113B5 113B7 113D1 113D3 11BC0-11BE0 13460-143FA 16100-1611D 16D40-16D6C 18CFF 1E5D0-1E5ED 1E5F0"""
NEWER_DIGITS = "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA"
#: Ranges of capitals, and the small letter of each range's first.
NEWER_CAPITALS = {"1C89": "1C8A", "A7CB": "264", "A7CC": "A7CD", "A7CE": "A7CF", "A7D2": "A7D3", "A7D4": "A7D5", "A7DA": "A7DB",
                  "A7DC": "19B", "10D50-10D65": "10D70", "16EA0-16EB8": "16EBB"}


def _code_points(ranges: str) -> list[int]:
    ends = [[int(end, 16) for end in part.split("-")] for part in ranges.split()]
    return [point for first, *last in ends for point in range(first, (last or [first])[0] + 1)]


#: An old letter or digit that stands for each newer one when words are cut.
_OLDER = dict.fromkeys(_code_points(NEWER_LETTERS), "x") | dict.fromkeys(_code_points(NEWER_DIGITS), "0")
_SMALL = {point: int(small, 16) + n for capitals, small in NEWER_CAPITALS.items() for n, point in enumerate(_code_points(capitals))}


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself where it is printable
    Latin-1, else the next unused one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class BpeCodec:
    """Encoder and decoder for one tokenizer file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("only lower-casing BPE files with an end-of-word suffix are read")
        suffix = model["end_of_word_suffix"]
        self.vocab = model["vocab"]
        #: By rank, what a merge joins and makes; the rank of each pair.
        self.merges: list[tuple[int, int, int]] = []
        self.ranks: dict[tuple[int, int], int] = {}
        for pair in model["merges"]:
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            ids = self.vocab[left], self.vocab[right]
            self.ranks.setdefault(ids, len(self.merges))
            self.merges.append((*ids, self.vocab[left + right]))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: s for s, i in self.vocab.items()} | {i: s for s, i in self.special.items()}
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        letters = _byte_letters()
        self.inner = [self.vocab[letter] for letter in letters]
        self.last = [self.vocab[letter + suffix] for letter in letters]
        self.words: dict[str, tuple[bytes, str]] = {}
        self.pieces: dict[str, tuple[bytes, str]] = {}

    def merge(self, word: str) -> list[int]:
        """Token ids of one word after all merges, lowest rank first, leftmost on ties."""
        letters = word.encode()
        symbols = [self.inner[b] for b in letters]
        symbols[-1] = self.last[letters[-1]]
        end = len(symbols)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        rank_of = self.ranks.get
        # An entry holds a merge's rank above the position of its left symbol.
        queue = [rank << 32 | left for left, pair in enumerate(zip(symbols, symbols[1:]))
                 if (rank := rank_of(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            left = entry & 0xFFFFFFFF
            first, second, merged = self.merges[entry >> 32]
            right = after[left]
            if symbols[left] != first or right == end or symbols[right] != second:
                continue
            symbols[left], symbols[right] = merged, -1
            following = after[left] = after[right]
            if following < end:
                before[following] = left
                if (rank := rank_of((merged, symbols[following]))) is not None:
                    heapq.heappush(queue, rank << 32 | left)
            previous = before[left]
            if previous >= 0 and (rank := rank_of((symbols[previous], merged))) is not None:
                heapq.heappush(queue, rank << 32 | previous)
        return [s for s in symbols if s >= 0]

    def split(self, piece: str) -> list[str]:
        """The words of a piece. Characters that neither Python's tables nor those above know
        count as symbols."""
        if piece.isascii() or "Cn" not in map(unicodedata.category, piece):
            return self.word.findall(piece)
        piece = piece.translate(_SMALL)
        shape = "".join(["\u0378" if unicodedata.category(c) == "Cn" else c for c in piece.translate(_OLDER)])
        return [piece[slice(*match.span())] for match in self.word.finditer(shape)]

    def encode_word(self, word: str) -> tuple[bytes, str]:
        """Packed ids and decoded text of a word."""
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= MAX_REMEMBERED:
                self.words.clear()
            ids = self.merge(word)
            found = self.words[word] = self.pack(ids), self.decode(ids)
        return found

    def encode_piece(self, piece: str) -> tuple[bytes, str]:
        """Packed ids and decoded text of a piece without white space."""
        found = [self.encode_word(word) for word in self.split(piece)]
        if len(self.pieces) >= MAX_REMEMBERED:
            self.pieces.clear()
        # A piece of one word shares what is remembered of the word.
        packed = self.pieces[piece] = found[0] if len(found) == 1 else (
            b"".join([ids for ids, _ in found]), " ".join([text for _, text in found]))
        return packed

    @staticmethod
    def pack(ids) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids) -> str:
        return " ".join([self.strings[i] for i in ids])

    def encode(self, text: str) -> tuple[bytes, str]:
        """Packed ids and decoded text. Special tokens written out in ``text`` become their ids."""
        found: list[tuple[bytes, str]] = []
        for part in self.special_split.split(text) if self.special_split else [text]:
            if part in self.special:
                found.append((self.pack([self.special[part]]), part))
                continue
            # Each letter is lower-cased by itself, so a capital sigma never takes its final form.
            lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            known = self.pieces.get
            found += [known(piece) or self.encode_piece(piece) for piece in _SOLID.findall(lowered)]
        return b"".join([ids for ids, _ in found]), " ".join([s for _, s in found])


@functools.lru_cache(maxsize=1)
def codec(content: str) -> BpeCodec:
    """The codec of this worker process, kept between tasks."""
    return BpeCodec(content)


def encode_texts(docs: DataFrame, tokenizer_file: str, text_col: str = "text", keep_ids: bool = True) -> DataFrame:
    """``docs`` without ``text_col``, with ``token_ids`` (array of int; left out unless
    ``keep_ids``), ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned 32-bit
    integers) and ``decoded_sha256`` (of the decoded text in UTF-8).

    A NULL or blank text has no tokens. Other columns pass through; those named like an
    output column are replaced. The file is read once, by the driver."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    made = ["token_ids", "n_tokens", "ids_sha256", "decoded_sha256"]
    kept = [c for c in docs.columns if c != text_col and c not in made]

    def encode(batches):
        own = codec(content.value)
        for batch in in_slices(batches, TEXTS_AT_ONCE):
            ids, counts, id_hashes, text_hashes = [], [], [], []
            for text in batch.column(len(kept)):
                packed, decoded = own.encode(text.as_py() or "")
                counts.append(len(packed) // 4)
                id_hashes.append(hashlib.sha256(packed).hexdigest())
                text_hashes.append(hashlib.sha256(decoded.encode()).hexdigest())
                if keep_ids:
                    ids.append(packed)
            columns = [pa.array(counts, pa.int64()), pa.array(id_hashes, pa.string()), pa.array(text_hashes, pa.string())]
            if keep_ids:
                offsets = pa.array([0, *_running(counts)], pa.int32())
                values = pa.Array.from_buffers(pa.int32(), sum(counts), [None, pa.py_buffer(b"".join(ids))])
                columns.insert(0, pa.ListArray.from_arrays(offsets, values))
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + columns, [*kept, *made[0 if keep_ids else 1:]])
        own.words.clear()
        own.pieces.clear()

    schema = docs.select(*kept).schema
    if keep_ids:
        schema = schema.add("token_ids", ArrayType(IntegerType()))
    schema = schema.add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")
    return docs.select(*[F.col(f"`{c}`") for c in kept], text_col).mapInArrow(encode, schema)


def _running(counts):
    total = 0
    for n in counts:
        total += n
        yield total


def word_tokenizer_file() -> str:
    """The word-end BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return encode_texts(docs, word_tokenizer_file(), keep_ids=False)
