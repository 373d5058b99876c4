"""Questions about the words of reviews: ratings by word and category, and text search.

A word is a run of letters of any script, in lower case; everything else separates words.
Texts are turned into words where they are read. Reviews are checked (their business and
author must exist) by their ids alone, and meet their words once, by review id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewmart.functions import clean_tokens
from reviewmart.functions.keys import hash_key
from reviewmart.operators.joins import skew_safe_join
from reviewmart.plans.warehouse import distinct_businesses


def text_words(text) -> Column:
    """All words of a text in order, repeats included; NULL for NULL."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower)


def category_word_ratings(reviews: DataFrame, fact_review: DataFrame, businesses: DataFrame, hot_businesses=None) -> DataFrame:
    """``category, word, review_count, avg_stars``: the rated reviews of businesses of each
    category that hold a word, and their mean stars. ``reviews`` has the texts and
    ``fact_review`` says which reviews count.

    Businesses with the same categories are summed together before the sums are spread over
    the categories, so a review counts once per word and not once per word and category."""
    lists = distinct_businesses(businesses, ["business_id", "categories"]).select(
        "business_id", F.array_sort(F.array_distinct(clean_tokens("categories"))).alias("categories")).where(F.size("categories") > 0)
    rated = fact_review.where(F.col("stars").isNotNull()).select("review_id", "business_id", "stars")
    rated = skew_safe_join(rated, lists, "business_id", "inner", hot_businesses).select("review_id", "stars", "categories")
    words = reviews.where(F.col("text").isNotNull()).select("review_id", F.array_distinct(text_words("text")).alias("words"))
    words = words.groupBy("review_id").agg(F.first("words").alias("words"))  # repeated lines are copies
    per_list = words.join(rated, "review_id").select("categories", "stars", F.explode("words").alias("word")).groupBy("categories", "word").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"))
    return per_list.select(F.explode("categories").alias("category"), "word", "n", "stars").groupBy("category", "word").agg(
        F.sum("n").alias("review_count"), (F.sum("stars") / F.sum("n")).alias("avg_stars"))


# Search ---------------------------------------------------------------------------------

#: Searches answered when none are given.
SEARCHES = ("rude waiter", "Jalapeño pizza", "late night cocktail", "ラーメン")
#: How soon further occurrences of a word stop counting, and how much long reviews are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
#: Folders of the index. A word lies in one of them, so a search reads few.
INDEX_PARTS = 64


def _part(word) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(INDEX_PARTS)).cast("int")


def write_word_index(reviews: DataFrame, fact_review: DataFrame, index_dir: str) -> None:
    """Writes the index of all reviews in ``fact_review`` that have a text, replacing an earlier
    one: ``postings`` with a row per word and review (how often, and the review's length),
    in ``INDEX_PARTS`` folders and sorted by word, ``reviews`` with the id behind each review's
    64-bit key, and ``totals`` with the number of reviews and of all their words."""
    known = fact_review.select("review_id")
    texts = reviews.where(F.col("text").isNotNull())
    words = texts.select("review_id", text_words("text").alias("words")).groupBy("review_id").agg(F.first("words").alias("words")).join(known, "review_id", "left_semi")
    held = words.select("review_id", F.size("words").alias("length"), F.explode("words").alias("word"))
    # A review's words are in one task already, so counting them needs no shuffle.
    postings = held.groupBy("review_id", "word", "length").agg(F.count(F.lit(1)).alias("times")).select(
        "word", "length", F.col("times").cast("int").alias("times"), hash_key("review_id").alias("review_key"), _part("word").alias("part"))
    # Common words have very many reviews: a folder is written by several tasks.
    spread = postings.repartition("part", F.pmod("review_key", F.lit(8)))
    spread.sortWithinPartitions("part", "word").write.mode("overwrite").partitionBy("part").parquet(f"{index_dir}/postings")
    lengths = texts.select("review_id", F.size(text_words("text")).alias("length")).distinct().join(known, "review_id", "left_semi")
    lengths.select("review_id", hash_key("review_id").alias("review_key"), "length").write.mode("overwrite").parquet(f"{index_dir}/reviews")
    lengths = reviews.sparkSession.read.parquet(f"{index_dir}/reviews")
    lengths.agg(F.count(F.lit(1)).alias("reviews"), F.sum("length").alias("words")).write.mode("overwrite").parquet(f"{index_dir}/totals")


def search_index(spark: SparkSession, index_dir: str, searches=SEARCHES, k: int = 10) -> DataFrame:
    """``search, rank, review_id, score``: the ``k`` reviews that fit each search best, read
    from the index alone. Rare words count more than common ones, further occurrences less
    than the first, and long reviews less than short ones. Repeated searches are one."""
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(text_words("search"))).alias("word"))
    wanted = asked.select("word", _part("word").alias("part")).distinct().collect()  # the searches' own words
    postings = spark.read.parquet(f"{index_dir}/postings").where(
        F.col("part").isin(sorted({r.part for r in wanted})) & F.col("word").isin(sorted({r.word for r in wanted})))
    n_reviews, n_words = spark.read.parquet(f"{index_dir}/totals").first()
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log(1 + (F.lit(n_reviews) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    asked = F.broadcast(asked.join(holders, "word").select("search", "word", rarity.alias("rarity")))
    mean_length = (n_words or 0) / max(n_reviews, 1) or 1.0
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean_length)
    scores = postings.join(asked, "word").groupBy("search", "review_key").agg(
        F.sum(F.col("rarity") * F.col("times") * (SATURATION + 1) / (F.col("times") + held_back)).alias("score"))
    scores = scores.join(spark.read.parquet(f"{index_dir}/reviews").select("review_key", "review_id"), "review_key")
    best = Window.partitionBy("search").orderBy(F.round("score", 6).desc(), "review_id")
    return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("search", "rank", "review_id", "score")
