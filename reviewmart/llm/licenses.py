"""Licences of files: by their own notice, else by the nearest licence file above them.

Passages of a file are compared with licence templates by the cosine of their TF-IDF vectors,
with document frequencies taken over the templates. Every line and sentence is compared with
one-line notices; a source file's opening comment and a licence file's whole text, and each
of their paragraphs, with titles, usual headers and full texts. Only passages that speak of a
licence or permission are compared. Words are counted only in passages that hold enough of a
template's weight to reach the threshold, which is decided within the file's row. A file without a notice takes the licence that a licence file (``LICENSE``,
``LICENCE``, ``COPYING`` or ``NOTICE``) states in its directory or the nearest one above.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.license_templates import NOTICES, TEXTS
from reviewmart.operators.joins import hot_keys, skew_safe_join
from reviewmart.session import checkpointed

#: A passage without any of these declares no licence, even if it has the name of one, such as MIT.
_GRANTS = "licen[sc]e|permission|permitted|unencumbered"
_WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
_LICENCE_FILE = r"(?i)^(LICEN[SC]E|COPYING|NOTICE)(\.[a-z]+)?$"
_BLOCK_COMMENT = r'(?s)^\s*(/\*.*?\*/|<!--.*?-->|""".*?""")'
#: The start of the first line, after the opening one, that is no comment.
_CODE = r"(?m)^(?![ \t]*(?:#|//|--|;|%))"


def _template_weights(templates) -> tuple[dict[str, float], list[dict[str, float]]]:
    """The words' inverse document frequencies, and each template's word weights with unit norm."""
    counts = [Counter(re.findall(_WORD, text.lower())) for _, text in templates]
    idf = {w: 1 + math.log(len(counts) / sum(w in c for c in counts)) for c in counts for w in c}
    norms = [math.sqrt(sum((n * idf[w])**2 for w, n in words.items())) for words in counts]
    return idf, [{w: n * idf[w] / norm for w, n in words.items()} for words, norm in zip(counts, norms)]


def _can_reach(weights: list[dict[str, float]], threshold: float) -> Column:
    """True for ``words`` that hold enough of some template's weight: a passage's cosine with a
    template is at most the root of the squared weights of the words they share."""
    def shared(template):
        squares = F.create_map(*[F.lit(x) for word, weight in template.items() for x in (word, weight**2)])
        common = F.array_intersect("words", F.array(*map(F.lit, template)))
        return F.aggregate(common, F.lit(0.0), lambda total, word: total + squares[word])

    return reduce(or_, [shared(template) >= threshold**2 - 1e-9 for template in weights])


def similar_passages(passages: DataFrame, templates, threshold: float) -> DataFrame:
    """``(path, license, similarity)`` for each of ``(path, passages)``' lower-case passages and
    each template whose cosine reaches the threshold."""
    spark = passages.sparkSession
    idf, weights = _template_weights(templates)
    likely = F.filter("passages", lambda passage: F.rlike(passage, F.lit(_GRANTS)))
    # The outer form, because Spark filters the plain one by the array's size and so makes each array twice.
    cut = passages.select("path", F.posexplode_outer(F.transform(
        likely, lambda passage: F.regexp_extract_all(passage, F.lit(f"({_WORD})")))).alias("number", "words")).where(_can_reach(weights, threshold))
    words = cut.select("path", "number", F.explode("words").alias("word")).groupBy("path", "number", "word").count()
    frequency = F.broadcast(spark.createDataFrame(list(idf.items()), "word string, idf double"))
    rare = 1 + math.log(len(templates))
    weighted = words.join(frequency, "word", "left").withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(rare)))
    norms = weighted.groupBy("path", "number").agg(
        F.sqrt(F.sum(F.col("weight")**2)).alias("norm"), F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("word", "weight"))).alias("known"))
    shares = [(n, templates[n][0], word, weight) for n, template in enumerate(weights) for word, weight in template.items()]
    template = F.broadcast(spark.createDataFrame(shares, "template int, license string, word string, share double"))
    scored = norms.select("path", "number", "norm", F.explode("known").alias("known")).select("path", "number", "norm", "known.*").join(
        template, "word").groupBy("path", "number", "template", "license").agg((F.sum(F.col("weight") * F.col("share")) / F.first("norm")).alias("similarity"))
    return scored.where(F.col("similarity") >= threshold).select("path", "license", "similarity")


def _is_licence_file() -> Column:
    return F.rlike(F.regexp_extract("path", r"[^/]*$", 0), F.lit(_LICENCE_FILE))


def own_licenses(files: DataFrame, notices=NOTICES, texts=TEXTS, threshold: float = 0.7) -> DataFrame:
    """``(path, license, similarity)`` of files that declare a licence; of several the most
    similar, then the first by name."""
    lower = F.lower("text")
    files = files.where(F.rlike(lower, F.lit(_GRANTS)))
    lines = files.select("path", F.split(lower, r"[\n\r]+|(?<=[.;]) ").alias("passages"))
    block = F.regexp_extract(lower, _BLOCK_COMMENT, 1)
    top = F.when(_is_licence_file(), lower).when(block != "", block).otherwise(F.split(lower, _CODE, 2)[0])
    paragraphs = F.split("top", r"\n[^a-z0-9\n]*\n")
    tops = files.select("path", top.alias("top")).select("path", F.array_distinct(F.concat(F.array("top"), paragraphs)).alias("passages"))
    found = similar_passages(lines, notices, threshold).unionByName(similar_passages(tops, texts, threshold))
    best = F.min(F.struct((-F.round("similarity", 9)).alias("low"), "license")).alias("best")
    return found.groupBy("path").agg(best).select("path", F.col("best.license").alias("license"), (-F.col("best.low")).alias("similarity"))


def file_licenses(files: DataFrame, notices=NOTICES, texts=TEXTS, threshold: float = 0.7) -> DataFrame:
    """``(path, license, similarity, licensed_by)`` per file of ``(path, text)``.

    ``licensed_by`` is the path itself for a file's own notice, else the directory whose
    licence file decides; all three are NULL where no licence is known. Of several licence
    files in one directory, the first licence by name counts. Paths must be unique; a NULL
    path or text has no licence, and further columns are ignored."""
    own = checkpointed(own_licenses(files, notices, texts, threshold))
    directory = F.regexp_replace("path", r"[^/]*$", "")
    stated = own.where(_is_licence_file()).groupBy(
        directory.alias("above")).agg(F.min("license").alias("inherited"))
    placed = files.select("path", directory.alias("directory"))
    directories = placed.select("directory").distinct()
    steps = F.split("directory", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.when(n == 0, F.lit("")).otherwise(
        F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))))).alias("above")
    nearest = directories.select("directory", above).join(stated, "above").groupBy("directory").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest")).select("directory", "nearest.above", "nearest.inherited")
    found = skew_safe_join(placed, nearest, "directory", "left", hot_keys(placed, "directory")).join(own, "path", "left")
    return found.select(
        "path", F.coalesce("license", "inherited").alias("license"), "similarity",
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("above")).alias("licensed_by"))
