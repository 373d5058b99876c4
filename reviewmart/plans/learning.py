"""Learned models over reviews, trained and applied as Spark jobs.

The star predictor learns a sentiment lexicon: for every word, how far the mean
stars of the training reviews that use it lie from the overall mean, shrunk
towards zero for rare words. A review's score is the sum of its words' values;
a calibration table maps score bands to the median stars of the training reviews
in that band (the median minimises absolute error). Training is two
aggregations and one quantile sketch; prediction is two joins.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from reviewmart.operators.joins import skew_safe_join
from reviewmart.operators.keys import dense_keys
from reviewmart.session import checkpointed

# Held-out reviews: those whose id ends in one of these characters.
HELD_OUT_SUFFIXES = "ABCDEFGH"
_WORD = r"[\p{L}\p{N}]+('[\p{L}\p{N}]+)?"


def held_out(review_id) -> F.Column:
    col = F.col(review_id) if isinstance(review_id, str) else review_id
    return F.substring(col, -1, 1).isin(*HELD_OUT_SUFFIXES)


def review_words(reviews: DataFrame, keep=()) -> DataFrame:
    """``(review_id, *keep, word)`` for each distinct lower-cased word of a review's text."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0))
    return reviews.select("review_id", *keep, F.explode(words).alias("word"))


# Largest lexicon broadcast to every task; a larger one is joined by shuffling on the word.
MAX_BROADCAST_WORDS = 2_000_000


class StarModel:
    """A fitted lexicon and calibration table (both DataFrames)."""

    def __init__(self, lexicon: DataFrame, calibration: DataFrame, splits: list[float], fallback: float,
                 lexicon_rows: int):
        self.lexicon = lexicon
        self.calibration = calibration
        self.splits = splits
        self.fallback = fallback
        self.lexicon_rows = lexicon_rows

    def scores(self, reviews: DataFrame) -> DataFrame:
        """``(review_id, score)``; words absent from the lexicon count 0. A lexicon within
        :data:`MAX_BROADCAST_WORDS` (counted when it was fitted) is broadcast; a larger
        one is shuffled, with the most frequent words (found from a sample) split off
        so that a word used in every review does not land in one task."""
        words = review_words(reviews)
        if self.lexicon_rows <= MAX_BROADCAST_WORDS:
            valued = words.join(F.broadcast(self.lexicon), "word", "left")
        else:
            valued = skew_safe_join(words, self.lexicon, "word", "left")
        summed = valued.groupBy("review_id").agg(F.sum(F.coalesce("value", F.lit(0.0))).alias("score"))
        return reviews.select("review_id").join(summed, "review_id", "left").fillna(0.0, subset=["score"])

    def predict(self, reviews: DataFrame) -> DataFrame:
        """``(review_id, predicted_stars)``, from 1 to 5 whatever stars the training reviews hold."""
        banded = _bands(self.scores(reviews), self.splits)
        stars = F.coalesce("median_stars", F.lit(self.fallback)).cast("double")
        return banded.join(F.broadcast(self.calibration), "band", "left").select(
            "review_id", F.greatest(F.lit(1.0), F.least(F.lit(5.0), stars)).alias("predicted_stars")
        )


def _bands(scored: DataFrame, splits: list[float]) -> DataFrame:
    edges = [-float("inf")] + splits + [float("inf")]
    return Bucketizer(splits=edges, inputCol="score", outputCol="band").transform(scored)


def fit_star_model(train: DataFrame, shrinkage: float = 5.0, bands: int = 20) -> StarModel:
    """Fits the lexicon and calibration on ``(review_id, text, stars)`` rows."""
    mean, median = train.agg(F.avg("stars"), F.percentile_approx("stars", 0.5, 10000)).first()
    words = review_words(train, keep=["stars"])
    lexicon = (
        words.groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("total"))
        .select("word", ((F.col("total") - F.col("n") * F.lit(mean)) / (F.col("n") + F.lit(shrinkage))).alias("value"))
        .persist()
    )
    model = StarModel(lexicon, None, [], float(median), lexicon.count())
    scored = model.scores(train).join(train.select("review_id", "stars"), "review_id").persist(
        StorageLevel.MEMORY_AND_DISK
    )
    probabilities = [i / bands for i in range(1, bands)]
    # ``bands - 1`` band edges from a quantile sketch: a fixed, small number of values.
    splits = sorted(set(scored.approxQuantile("score", probabilities, 0.001)))
    calibration = (
        _bands(scored, splits)
        .groupBy("band")
        .agg(F.percentile_approx("stars", 0.5, 10000).alias("median_stars"))
        .persist()
    )
    calibration.count()
    scored.unpersist()
    return StarModel(lexicon, calibration, splits, float(median), model.lexicon_rows)


def review_star_predictor(reviews_with_text: DataFrame) -> DataFrame:
    """Trains on rated reviews with text whose id does not end in A..H and predicts
    stars for those that do."""
    rows = (
        reviews_with_text.where(F.col("stars").isNotNull() & F.col("text").isNotNull())
        .select("review_id", "text", F.col("stars").cast("double").alias("stars"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    model = fit_star_model(rows.where(~held_out("review_id")))
    # The predictions are written to the checkpoint folder, so the cached training
    # rows and model tables can be released before returning.
    predicted = checkpointed(model.predict(rows.where(held_out("review_id"))))
    for cached in (rows, model.lexicon, model.calibration):
        cached.unpersist()
    return predicted


def business_recommendations(fact_review: DataFrame, k: int = 10, rank: int = 10, max_iter: int = 10,
                             reg: float = 0.1, seed: int = 7) -> DataFrame:
    """The ``k`` businesses each reviewer has not reviewed with the highest ratings
    predicted by matrix factorisation (alternating least squares) of the
    user-by-business matrix of mean review stars.

    ALS needs integer ids, so users and businesses get dense keys. To return ``k``
    unreviewed businesses exactly, a user who reviewed ``m`` businesses needs the top
    ``k + m`` predictions; users are grouped by ``m`` rounded up to a power of two and
    each group asks for ``k`` plus that many, so the candidates never exceed twice
    what the user needs and no user is cut short.
    """
    from pyspark.ml.recommendation import ALS

    rated = fact_review.where(F.col("stars").isNotNull()).groupBy("user_id", "business_id").agg(
        F.avg("stars").alias("rating")
    )
    users = dense_keys(rated, "user_id", "user")
    items = dense_keys(rated, "business_id", "item")
    matrix = rated.join(users, "user_id").join(items, "business_id").select(
        F.col("user").cast("int"), F.col("item").cast("int"), "rating"
    ).persist()
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="item", ratingCol="rating",
              coldStartStrategy="drop", nonnegative=True, seed=seed)
    model = als.fit(matrix)

    reviewed = matrix.groupBy("user").agg(F.count(F.lit(1)).alias("m"))
    grouped = reviewed.withColumn("group", F.ceil(F.log2(F.col("m"))).cast("int"))
    groups = [r[0] for r in grouped.select("group").distinct().collect()]  # at most ~31 values
    candidates = None
    for g in groups:
        subset = grouped.where(F.col("group") == g).select("user")
        recs = model.recommendForUserSubset(subset, k + 2**g)
        candidates = recs if candidates is None else candidates.unionByName(recs)
    flat = candidates.select("user", F.inline("recommendations")).withColumnRenamed("rating", "score")
    unseen = flat.join(matrix.select("user", "item"), ["user", "item"], "left_anti")
    named = unseen.join(users, "user").join(items, "item")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("business_id"))
    ranked = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    out = checkpointed(ranked.select(
        "user_id", "rank", "business_id", F.col("score").cast("double").alias("predicted_stars")
    ))
    matrix.unpersist()
    return out
