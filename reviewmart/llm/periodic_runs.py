"""Passages that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words in which words ``period`` apart are identical, as long as it can
be and with the smallest such period. Runs are read off a dictionary of basic factors: for
each power of two, every stretch of that many words gets a number, and equal stretches get
the same one. Within a run, each stretch occurs again one period later. So the level whose
stretches are at least one period and less than two long shows the run as neighbouring
positions whose next equal stretch is equally far away, at most one stretch. These positions
propose a period; together with the stretch behind the last of them they extend over the
whole run. A period is looked for on one level only, so that no run is found twice.

A stretch that occurs once in its text can't be part of an equal longer one. Such positions
leave the next level, which keeps the work near one pass over ordinary texts.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.shingles import text_blocks

_RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def find_runs(words: np.ndarray, text_of: np.ndarray, min_length: int, min_periods: int) -> np.ndarray:
    """``(start, length, period)`` rows of all runs, by start and period, in the word numbers
    ``words`` of several texts that lie end to end; ``text_of`` tells each word's text. Exact
    for two periods or more (``min_periods``)."""
    found = [np.zeros((0, 3), dtype=np.int64)]
    at, name, factor = np.arange(len(words)), words.astype(np.int64), 1
    while len(at):
        order = np.argsort(name, kind="stable")
        place, ranked = at[order], name[order]
        equal = ranked[1:] == ranked[:-1]
        again = equal & (text_of[place[1:]] == text_of[place[:-1]])
        distance = np.zeros(len(at), dtype=np.int64)
        distance[order[:-1]] = np.where(again, place[1:] - place[:-1], 0)

        proposing = np.flatnonzero((2 * distance > factor) & (distance <= factor))
        start, period = at[proposing], distance[proposing]
        opens = np.append(True, (np.diff(start) != 1) | (np.diff(period) != 0))[:len(start)]
        first = np.flatnonzero(opens)
        positions = np.diff(np.append(first, len(start)))
        runs = np.stack([start[first], positions - 1 + factor + period[first], period[first]], axis=1)
        found.append(runs[runs[:, 1] >= np.maximum(min_length, min_periods * runs[:, 2])])

        # The next level's stretches are pairs of neighbouring ones of this level.
        repeated = np.zeros(len(at), dtype=bool)
        repeated[order[:-1]] |= again
        repeated[order[1:]] |= again
        number = np.full(len(words) + factor, -1, dtype=np.int64)
        number[place] = np.append(0, np.cumsum(~equal))
        number[at[~repeated]] = -1
        at = at[repeated]
        at = at[(number[at + factor] >= 0) & (text_of[np.minimum(at + factor, len(words) - 1)] == text_of[at])]
        name = number[at] * len(words) + number[at + factor]
        factor *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _find(min_length: int, min_periods: int):
    def find(batches):
        for ids, texts in text_blocks(batches):
            split = [(text or b"").split() for text in texts.cast(pa.large_binary()).to_pylist()]
            bounds = np.array([0, *accumulate(map(len, split))])
            words = pa.array([word for text in split for word in text], pa.large_binary())
            text_of = np.repeat(np.arange(len(split)), np.diff(bounds))
            runs = find_runs(words.dictionary_encode().indices.to_numpy(), text_of, min_length, min_periods)

            # A word is repeated if more runs have passed their first period than have ended.
            start, length, period = runs.T
            change = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            repeats = np.cumsum(change) > 0
            collapsed = []
            for text, first in zip(split, bounds):
                drop = repeats[first:first + len(text)]
                collapsed.append(b" ".join([w for w, d in zip(text, drop) if not d] if drop.any() else text))

            cuts = np.searchsorted(start, bounds)
            fields = [pa.array(start - bounds[text_of[start]]), pa.array(length), pa.array(period)]
            rows = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), rows),
                 pa.array(collapsed, pa.binary()).cast(pa.string())], ["id", "n_words", "runs", "collapsed"])
    return find


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6,
                  min_periods: int = 4) -> DataFrame:
    """``(id_col, n_words, runs, collapsed)`` per row of ``docs``.

    Words are what white space (blank, tab to carriage return) separates, numbered from 0.
    ``runs`` lists ``start``, ``length`` and ``period`` of every run of at least
    ``min_length`` words and ``min_periods`` periods (two or more), by start, then period.
    ``collapsed`` has the words that no run repeats, joined by single blanks: of each run
    its first period. A NULL or blank text has no words, no runs and an empty ``collapsed``.
    Ids may repeat or be NULL; other columns are ignored; an empty table gives an empty result."""
    if min_periods < 2:
        raise ValueError("a run has at least two periods")
    id_type = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _find(min_length, min_periods), f"id {id_type}, n_words bigint, runs {_RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def run_summaries(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the run with the most periods (of equals the
    first), and digests of all runs and of the collapsed text."""
    longer = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("best", longer).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
