"""Language identification in two steps: first the language family, then one-versus-one
linear support vector machines between the related languages of that family.

A text's features are the relative frequencies of its letter pairs and triples, hashed into
a fixed number of slots; runs of other characters count as one word break. Everything
learned is linear in them, so prediction adds up one weight per pair and triple: the whole
text is read, in slices, in bounded memory. The machines are fitted on a bounded sample of
the labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.llm.tables import in_slices, read_table

UNDETERMINED = "und"
N_SLOTS = 1 << 13
#: Characters handled at a time.
SLICE = 1 << 18
#: Texts told apart at a time.
TEXTS_AT_ONCE = 2000

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
}
_FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}


def _letters(text: str) -> np.ndarray:
    """Lower-cased code points with 0 for everything that is no letter."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    unique, where = np.unique(points, return_inverse=True) if len(points) < 4096 else (None, None)
    if unique is not None:
        return np.where([chr(p).isalpha() for p in unique], unique, 0).astype(np.uint32)[where]
    return np.where(_letter_table()[points], points, 0).astype(np.uint32)


_TABLE: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    if not _TABLE:
        _TABLE.append(np.fromiter((chr(p).isalpha() for p in range(0x110000)), dtype=bool, count=0x110000))
    return _TABLE[0]


def _grams(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slot and first position of every letter pair and triple that holds a letter and no
    two breaks in a row."""
    a, b = points[:-1], points[1:]
    pair = (a * np.uint32(0x9E3779B1) + b) * np.uint32(0x85EBCA6B)
    triple = (pair[:-1] + points[2:]) * np.uint32(0xC2B2AE35)
    solid = (a != 0) | (b != 0)
    at2, at3 = np.flatnonzero(solid), np.flatnonzero(solid[:-1] & solid[1:])
    slots = np.concatenate([pair[at2], triple[at3]]) >> np.uint32(32 - 13)
    return slots.astype(np.int32), np.concatenate([at2, at3])


def _slices(texts: list[str]):
    """Groups of texts of about ``SLICE`` characters: code points with a break around each
    text, and the row of each code point. Long texts are cut, overlapping by two."""
    parts, rows, size = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(len(text), 1), SLICE):
            piece = text[start:start + SLICE + 2]
            parts.append(f" {piece} " if len(text) <= SLICE else piece)
            rows.append(row)
            size += len(piece)
            if size >= SLICE:
                yield _joined(parts, rows)
                parts, rows, size = [], [], 0
    if parts:
        yield _joined(parts, rows)


def _joined(parts: list[str], rows: list[int]) -> tuple[np.ndarray, np.ndarray]:
    points = [_letters(part) for part in parts]
    return np.concatenate(points), np.repeat(rows, [len(p) for p in points])


def _frequencies(batches):
    """Slots and relative frequencies of each text, for training."""
    for batch in batches:
        slots, shares = [], []
        for text in batch.column(1):
            counts = np.zeros(N_SLOTS)
            for points, _ in _slices([text.as_py() or ""]):
                counts += np.bincount(_grams(points)[0], minlength=N_SLOTS)
            used = np.flatnonzero(counts)
            slots.append(used)
            shares.append(counts[used] / max(counts.sum(), 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(slots, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32())),
             batch.column(2)], ["lang", "slots", "shares", "hash"])


@dataclass(frozen=True)
class LanguageModel:
    """Weights by slot: a column per family, then a column per pair of related languages."""

    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; ``und`` and 0 where no letter occurs."""
        sums = np.zeros((len(texts), self.weights.shape[1]))
        grams, letters = np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        for points, rows in _slices(texts):
            letters[rows[points != 0]] = True
            slots, at = _grams(points)
            row = rows[at]
            grams += np.bincount(row, minlength=len(texts))
            for column in range(self.weights.shape[1]):
                sums[:, column] += np.bincount(row, weights=self.weights[slots, column], minlength=len(texts))
        margins = sums / np.maximum(grams, 1)[:, None] + self.offsets
        return self._decide(margins, letters)

    def _decide(self, margins: np.ndarray, letters: np.ndarray) -> tuple[list[str], list[float]]:
        if not self.languages:
            return [UNDETERMINED] * len(margins), [1.0 if letter else 0.0 for letter in letters]
        families = list(self.languages)
        of_family = margins[:, :len(families)]
        chance = np.exp(4 * (of_family - of_family.max(axis=1, keepdims=True)))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        sure = 1 / (1 + np.exp(-np.clip(4 * margins[:, len(families):], -50, 50)))
        found, scores = [], []
        for row in range(len(margins)):
            languages = self.languages[families[best[row]]]
            wins = {language: [] for language in languages}
            for column, (first, second) in enumerate(self.pairs):
                if first in wins:
                    wins[first].append(sure[row, column])
                    wins[second].append(1 - sure[row, column])
            # Most duels won, then the clearer ones, then the first by name.
            winner = max(languages, key=lambda x: (sum(w > 0.5 for w in wins[x]), sum(wins[x])))
            found.append(winner if letters[row] else UNDETERMINED)
            scores.append(float(chance[row, best[row]] * min(wins[winner], default=1.0)) if letters[row] else 0.0)
        return found, scores


def train_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                         rows_per_language: int = 1500) -> LanguageModel:
    """Learns from at most ``rows_per_language`` rows of each language, those whose ids hash
    lowest. Rows without a text or language are left out; without any row, the model calls
    every text ``und``, with score 1 if it has a letter."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    keys = rows.select(F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("hash"))
    counts = dict(keys.groupBy("lang").count().collect())
    if not counts:
        return LanguageModel({}, [], np.zeros((N_SLOTS, 0)), np.zeros(0))
    # A threshold a little above the wanted share keeps all but the sample out of the ranking.
    share = F.create_map(*[F.lit(x) for n in counts for x in (n, min(1.0, 1.3 * rows_per_language / counts[n] + 1e-9))])
    place = (F.col("hash").cast("double") + 2.0**63) / 2.0**64
    near = rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("hash")).where(
        place <= share[F.col("lang")])
    features = near.mapInArrow(_frequencies, "lang string, slots array<int>, shares array<float>, hash long")
    ranked = features.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("hash", "slots")))
    sample = ranked.where(F.col("rank") <= rows_per_language).orderBy("hash", "lang", "slots").toArrow()

    languages: dict[str, list[str]] = {}
    for language in sorted(counts):
        languages.setdefault(_FAMILY_OF.get(language, language), []).append(language)
    pairs = [pair for related in languages.values() for pair in combinations(related, 2)]
    lang = np.array(sample["lang"].to_pylist())
    # 1 and -1 for the two sides a machine tells apart, 0 for rows it doesn't see.
    sides = [np.where(np.isin(lang, related), 1, -1) for related in languages.values()]
    sides += [(lang == first).astype(int) - (lang == second) for first, second in pairs]
    weights, offsets = _fit_machines(sample["slots"].combine_chunks(), sample["shares"].combine_chunks(), np.column_stack(sides))
    return LanguageModel(languages, pairs, weights, offsets)


def _fit_machines(slots: pa.ListArray, shares: pa.ListArray, sides: np.ndarray, epochs: int = 30,
                  rows_at_once: int = 256, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Linear machines with squared hinge loss, one per column of ``sides``, by Adam steps
    over a few rows at a time. Slots are scaled by the root of their mean frequency."""
    offsets, slots, shares = slots.offsets.to_numpy(), slots.values.to_numpy(), shares.values.to_numpy()
    n_rows = len(sides)
    scale = 1 / np.sqrt(np.bincount(slots, weights=shares, minlength=N_SLOTS) / n_rows + 1e-6)
    balance = np.stack([np.where(sides == sign, n_rows / 2 / np.maximum((sides == sign).sum(axis=0), 1), 0)
                        for sign in (-1, 1)]).sum(axis=0)
    weights = np.zeros((N_SLOTS + 1, sides.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    starts = range(0, n_rows, rows_at_once)
    for step in range(epochs * len(starts)):
        first = starts[step % len(starts)]
        last = min(first + rows_at_once, n_rows)
        dense = np.zeros((last - first, N_SLOTS + 1))
        span = slice(offsets[first], offsets[last])
        row = np.repeat(np.arange(last - first), np.diff(offsets[first:last + 1]))
        dense[row, slots[span]] = shares[span] * scale[slots[span]]
        dense[:, -1] = 1
        side = sides[first:last]
        short = np.maximum(1 - side * (dense @ weights), 0) * balance[first:last]
        slope = penalty * weights - dense.T @ (short * side) / len(dense)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        rate = 0.02 * (1 - step / (epochs * len(starts)))
        weights -= rate * (mean / (1 - 0.9**(step + 1))) / (np.sqrt(square / (1 - 0.99**(step + 1))) + 1e-8)
    return weights[:-1] * scale[:, None], weights[-1]


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score)`` for every row, from its text alone. A text that is NULL
    or has no letter gets ``und`` and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in in_slices(batches, TEXTS_AT_ONCE):
            found, scores = shared.value.predict([t or "" for t in batch.column(1).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                [id_col, "lang_pred", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {id_type}, lang_pred string, score double")


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the rows that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, source_dir, "documents")
    model = train_language_model(docs.where(~is_held_out()))
    return identify_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def keep_known_language(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without those whose language can't be told because they hold no letter, and
    with the predicted language where ``lang_col`` is NULL. The model learns from the labels
    there are; without any, every document with a letter stays and gets ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(train_language_model(docs.where(~is_held_out())))
    text_at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)

    def label(batches):
        for batch in in_slices(batches, TEXTS_AT_ONCE):
            found, scores = shared.value.predict([t or "" for t in batch.column(text_at).to_pylist()])
            lang = pc.coalesce(batch.column(lang_at), pa.array(found, pa.string()))
            told = pa.array([name != UNDETERMINED or score > 0 for name, score in zip(found, scores)], pa.bool_())
            yield batch.set_column(lang_at, lang_col, lang).filter(told)

    return docs.mapInArrow(label, docs.schema)
