"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character; dynamic
programming over the characters keeps the best score so far and how many tokens it takes.
Ties go to the longest last piece, as in the tokenizers library's unigram model. A character
that no piece covers counts as its UTF-8 bytes where the vocabulary has byte pieces;
otherwise a run of such characters is one unknown token.

Blanks become ``▁``, one of which also opens the text. No piece holds a ``▁`` after another
character, so a text's best split is that of its words, and each distinct word is counted
once per worker process, in a memory of bounded size.
"""

from __future__ import annotations

import functools
import math
import os
import re

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.tables import read_table

MAX_REMEMBERED = 300_000
#: How far an unknown character's score lies below the lowest piece's.
UNKNOWN_PENALTY = 10.0
#: A piece of rank r has a probability in proportion to 1 / (RANK_OFFSET + r).
RANK_OFFSET = 10
_WORDS = re.compile("▁*[^▁]+|▁+")


class UnigramCounter:
    """Counts tokens for ``(piece, score)`` pairs."""

    def __init__(self, pieces: list[tuple[str, float]]):
        if any("▁" in piece.lstrip("▁") for piece, _ in pieces):
            raise ValueError("a piece spans words")
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            if piece and piece not in self.automaton:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((score for _, score in pieces), default=0.0) - UNKNOWN_PENALTY
        names = {piece for piece, _ in pieces}
        self.has_bytes = all(f"<0x{b:02X}>" in names for b in range(256))
        self.words: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        """Tokens of the best split: highest score, then the longest last piece."""
        best: list[float | None] = [0.0] + [None] * len(word)
        tokens, in_unknown = [0] * (len(word) + 1), [False] * (len(word) + 1)
        matches = self.automaton.iter(word)
        match = next(matches, None)
        for end in range(1, len(word) + 1):
            single = False
            while match and match[0] == end - 1:  # the longest first
                length, score = match[1]
                single |= length == 1
                total = best[end - length] + score
                if best[end] is None or total > best[end]:
                    best[end], tokens[end] = total, tokens[end - length] + 1
                match = next(matches, None)
            if not single and (best[end] is None or best[end - 1] + self.unknown > best[end]):
                best[end], in_unknown[end] = best[end - 1] + self.unknown, True
                added = len(word[end - 1].encode()) if self.has_bytes else int(not in_unknown[end - 1])
                tokens[end] = tokens[end - 1] + added
        return tokens[-1]

    def count(self, text: str) -> int:
        """Tokens of a text; 0 if it is empty."""
        if not text:
            return 0
        total = 0
        for word in _WORDS.findall("▁" + text.replace(" ", "▁")):
            found = self.words.get(word)
            if found is None:
                if len(self.words) >= MAX_REMEMBERED:
                    self.words.clear()
                found = self.words[word] = self.count_word(word)
            total += found
        return total


def read_pieces(model: bytes) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece model with their log-probabilities.

    A unigram model stores these. A model of ranked merges has whole numbers instead, minus
    the rank of each piece by frequency; its probabilities are then taken from the rank by the
    Zipf-Mandelbrot law. Pieces for bytes and control marks never stand for text, so they get
    a lower score than any other."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    plain = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
    scores = {i: processor.get_score(i) for i in plain}
    if all(score.is_integer() for score in scores.values()):
        total = math.log(sum(1 / (RANK_OFFSET - score) for score in scores.values()))
        scores = {i: -math.log(RANK_OFFSET - score) - total for i, score in scores.items()}
    lowest = min(scores.values(), default=0.0) - 1
    return [(processor.id_to_piece(i), scores.get(i, lowest)) for i in ids]


@functools.lru_cache(maxsize=1)
def counter(model: bytes) -> UnigramCounter:
    """The counter of this worker process, kept between tasks."""
    return UnigramCounter(read_pieces(model))


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens)`` for every row; 0 for a NULL or empty text."""
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        own = counter(model.value)
        for batch in batches:
            counts = [own.count(text.as_py() or "") for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], [id_col, "n_tokens"])

    return docs.select(id_col, F.col(text_col)).mapInArrow(
        count, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document under the piece vocabulary in the folder ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, source_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
