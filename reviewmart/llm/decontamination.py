"""Benchmark passages in documents, also with other numbers, names or units.

Texts are turned into templates: numbers, units after a number and runs of capitalised words
inside a sentence become typed slots, everything else is lower-cased. All windows of eight
words of the templates are joined by hash; a shorter item is one window of its own length.
Where a window fits, item and document are laid side by side: they must agree in most words,
and each slot value of the item must stand for one and the same value throughout the
document's passage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.llm.tables import drop_ids, keep_ids, read_table
from reviewmart.session import checkpointed

WINDOW = 8
#: A window of a template needs so many words that are no slots.
LEAST_LITERALS = 4
#: Words that may be inserted or missing between two parts of an item.
MAX_INSERTED = 8
#: Benchmark windows (of 20 bytes) up to which they are sent to every executor.
MAX_BROADCAST_WINDOWS = 2_000_000

UNITS = ("mm", "cm", "m", "km", "mg", "g", "kg", "ml", "l", "s", "min", "h", "mph", "kmh", "feet", "inches", "miles",
         "pounds", "dollars", "euros", "cents", "percent", "seconds", "minutes", "hours", "days", "weeks", "months", "years",
         "meters", "metres", "kilometers", "kilometres", "grams", "kilograms", "liters", "litres", "degrees")

_SEPARATORS = r"[^\p{L}\p{N}]+"
#: Scripts that don't part words by blanks, of which each character counts as a word: Thai,
#: Lao, Burmese, Khmer, Japanese syllables and Chinese characters.
_UNPARTED = (r"[\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}"
             r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}]")
_MAYBE_UNPARTED = r"[\x{0E00}-\x{3FFFF}]"
#: The end of a word, and a run of capitalised ones. What repeats is possessive (``*+``): for any
#: other repeated group Java's matcher calls itself once per repetition, and a text that lists
#: thousands of names overflows its stack, which ends the executor.
_END = r"(?![\p{L}\p{N}])"
_CAPITALISED = rf"\p{{Lu}}\p{{Ll}}++{_END}(?: \p{{Lu}}\p{{Ll}}++{_END})*+"
#: A run of capitalised words inside a sentence, and a number with its separators.
_NAMES = rf"(?<=[\p{{Ll}}\p{{N}},;] ){_CAPITALISED}"
_NUMBER = rf"(?<![\p{{L}}\p{{N}}])\p{{N}}++{_END}(?:[.,]\p{{N}}++{_END})*+"
#: Stands before a run of names while a text is cut into words.
_MARK = "\x01"
_WORD = rf"{_MARK}{_CAPITALISED}|{_NUMBER}|[\p{{L}}\p{{N}}]+"


def _parted(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))
    return F.when(text.rlike(_MAYBE_UNPARTED), F.regexp_replace(text, _UNPARTED, " $0 ")).otherwise(text)


def words(text: Column) -> Column:
    """The words of a text in lower case, in order; a number with separators and a run of
    names are one word each. None for NULL."""
    plain = F.translate(_parted(text), _MARK, " ")
    found = F.regexp_extract_all(F.regexp_replace(plain, _NAMES, f"{_MARK}$0"), F.lit(_WORD), F.lit(0))
    return F.transform(found, lambda word: F.lower(F.ltrim(word, F.lit(_MARK))))


def template_words(text: Column) -> Column:
    """:func:`words` with ``slotname``, ``slotnumber`` and ``slotunit`` for what varies."""
    numbered = F.regexp_replace(F.regexp_replace(_parted(text), _NAMES, "slotname"), _NUMBER, "slotnumber")
    slots = F.regexp_replace(F.lower(numbered), rf"(?<=slotnumber )(?:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])", "slotunit")
    return F.array_remove(F.split(slots, _SEPARATORS), "")


def _windows(of: Column, length: Column) -> Column:
    """The hashes of all runs of ``length`` words, in order; NULL if there are too few words."""
    starts = F.when((length > 0) & (F.size(of) >= length), F.sequence(F.lit(1), F.size(of) - length + 1))
    return F.transform(starts, lambda at: F.xxhash64(F.slice(of, at, length)))


def _searched(of: Column, length: int) -> Column:
    """The words in which windows of ``length`` are sought: all, or for a window too short to
    tell a quotation from a common phrase, those of texts that have no further words."""
    return of if length >= LEAST_LITERALS else F.when(F.size(of) == length, of)


def _is_slot(word: Column) -> Column:
    return word.isin("slotname", "slotnumber", "slotunit")


def _item_windows(items: DataFrame) -> DataFrame:
    """``(item, item_at, hash, length, exact)``: the windows by which items are found. Those of
    an item in which slots leave too few words are made of its own words, not of the template."""
    length = F.least(F.size("item_template"), F.lit(WINDOW))
    literal = F.transform(F.sequence(F.lit(1), F.size("item_template") - length + 1), lambda at: F.size(
        F.filter(F.slice("item_template", at, length), lambda word: ~_is_slot(word))) >= LEAST_LITERALS)
    told = items.where(F.size("item_template") > 0).select("item", "item_words", "item_template", length.alias("length"), literal.alias("literal")).withColumn(
        "exact", ~F.array_contains("literal", True))
    hashes = F.when(F.col("exact"), _windows(F.col("item_words"), F.col("length"))).otherwise(_windows(F.col("item_template"), F.col("length")))
    return told.select("item", "length", "exact", "literal", F.posexplode(hashes).alias("item_at", "hash")).where(
        F.col("exact") | F.get("literal", F.col("item_at"))).drop("literal")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", least_share: float = 0.5) -> DataFrame:
    """``(id_col, item_col, matched_words, share, changed_slots)``: documents that hold at
    least ``least_share`` of an item's words in place, and how many slots differ.

    Up to ``MAX_INSERTED`` words may be inserted or left out between parts of an item; parts
    further apart aren't added up. An item of fewer than ``LEAST_LITERALS`` words, such as
    "Yes", is only found in texts that hold nothing else. NULL or empty texts match nothing.
    Repeated items are each reported."""
    items = benchmark.select(F.col(item_col).alias("item"), words(F.col(item_text_col)).alias("item_words"),
                             template_words(F.col(item_text_col)).alias("item_template"))
    wanted = checkpointed(_item_windows(items))
    kinds = sorted((r.length, r.exact) for r in wanted.select("length", "exact").distinct().collect()) or [(WINDOW, False)]
    sought = wanted.select("hash", "item", "item_at", "length", "exact")
    if wanted.count() <= MAX_BROADCAST_WINDOWS:
        sought = F.broadcast(sought)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut = texts.select("id", template_words(F.col("text")).alias("template"), *[words(F.col("text")).alias("words")] * any(exact for _, exact in kinds))
    held = reduce(DataFrame.unionByName, [
        cut.select("id", F.posexplode(_windows(_searched(F.col("words" if exact else "template"), length), F.lit(length))).alias("at", "hash")).withColumns(
            {"length": F.lit(length), "exact": F.lit(exact)}) for length, exact in kinds])
    places = checkpointed(held.join(sought, ["hash", "length", "exact"]).select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    # A part too short for a window stands near one that is found.
    in_order = Window.partitionBy("id", "item").orderBy("shift")
    apart = F.coalesce((F.col("shift") - F.lag("shift").over(in_order) > 2 * MAX_INSERTED).cast("int"), F.lit(0))
    shifts = places.withColumn("apart", apart).withColumn("passage", F.sum("apart").over(in_order)).select(
        "id", "item", "passage", F.col("shift").alias("from"), F.explode(F.sequence(F.col("shift") - MAX_INSERTED, F.col("shift") + MAX_INSERTED)).alias("shift")).groupBy(
        "id", "item", "passage", "shift").agg(F.max(F.col("shift") == F.col("from")).alias("found"))

    # Side by side: the document's words from the place where the item would begin.
    begin, skipped = F.greatest(F.col("shift"), F.lit(0)), F.greatest(-F.col("shift"), F.lit(0))
    both = keep_ids(texts, places, "id").select("id", words(F.col("text")).alias("words"), template_words(F.col("text")).alias("template")).join(
        shifts, "id").join(items, "item")
    n_words = F.size("item_words")
    pairs = F.arrays_zip(
        F.slice("words", begin + 1, n_words - skipped).alias("word"), F.slice("template", begin + 1, n_words - skipped).alias("kind"),
        F.slice("item_words", skipped + 1, n_words).alias("item_word"), F.slice("item_template", skipped + 1, n_words).alias("item_kind"),
        F.sequence(skipped + 1, n_words).alias("place"))
    laid = both.where(skipped < n_words).select("id", "item", "passage", "found", n_words.alias("n_words"), pairs.alias("pairs")).withColumn(
        "agree", F.transform("pairs", lambda p: p["kind"] == p["item_kind"]))

    def held_words(chosen) -> Column:
        return F.transform(F.filter("pairs", chosen), lambda p: F.struct(p["place"].alias("place"), F.when(
            _is_slot(p["kind"]), F.struct(p["item_word"].alias("item_word"), p["word"].alias("word"))).alias("slot")))

    def in_a_run(_, at: Column) -> Column:
        """Agrees together with two words beside it."""
        near = [F.get("agree", at + k) for k in range(-2, 3)]
        return near[2] & (near[0] & near[1] | near[1] & near[3] | near[3] & near[4])

    # Inserted or missing words shift the rest of an item: the parts of one passage are added
    # up, without words that agree alone, as these may do so by chance.
    passages = laid.groupBy("id", "item", "passage", "n_words").agg(F.flatten(F.collect_list(held_words(in_a_run))).alias("same"))
    laid = laid.where("found").select("id", "item", "n_words", held_words(lambda _, at: F.get("agree", at)).alias("same"))
    found = laid.unionByName(passages.select("id", "item", "n_words", "same")).select(
        "id", "item", "n_words", F.size(F.array_distinct("same.place")).alias("matched"),
        F.array_distinct(F.filter("same.slot", lambda slot: slot.isNotNull())).alias("slots"))
    consistent = F.size("slots") == F.size(F.array_distinct(F.col("slots.item_word")))
    changed = F.size(F.filter("slots", lambda p: p["item_word"] != p["word"]))
    best = F.max(F.struct("matched", (F.col("matched") / F.col("n_words")).alias("share"), (-changed).alias("unchanged"))).alias("best")
    return found.where(consistent & (F.col("matched") >= least_share * F.col("n_words"))).groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), F.col("best.matched").alias("matched_words"),
        F.col("best.share").alias("share"), (-F.col("best.unchanged")).alias("changed_slots"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    return drop_ids(docs, benchmark_matches(docs, benchmark))


def document_benchmark_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents hold which benchmark items."""
    return benchmark_matches(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
