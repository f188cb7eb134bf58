"""Rules that tell usable documents from junk, from counts in a text and a comparison with trusted texts.

The comparison is a log-likelihood ratio: the corpus and its trusted documents each give a multinomial over
hashed n-grams. Each word has two: its last three characters, and itself with the word before it.
A document's score is the mean logarithm of trusted over corpus probability, so long texts are not favoured.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]"
BUCKETS = 1 << 16
#: A document is rejected if its mean log ratio is lower; texts like the trusted ones lie around 0.
LEAST_RATIO = -0.5
#: Bits of the filter that spares most documents the join with the trusted keys.
FILTER_BITS = 1 << 24


def split_words(text: Column) -> Column:
    """The stretches between ASCII white space. Splitting at single spaces is much faster than by a pattern."""
    rare = "\t\x0b\f\r"
    some = text.contains(rare[0]) | text.contains(rare[1]) | text.contains(rare[2]) | text.contains(rare[3])
    spaced = F.replace(F.when(some, F.translate(text, rare, " " * len(rare))).otherwise(text), F.lit("\n"), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def _once(array: Column) -> Column:
    """The array, computed once a row: Spark copies no expression with a row id into the filters and lambdas that use it."""
    return F.when(F.monotonically_increasing_id() >= 0, array)


def with_text_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Append ``_words`` and the counts n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Null texts have no words. Columns of these names are replaced. Repeated three-word windows are found
    by sorting window hashes, each with its place in the low bits, so that the work stays near linear.
    """
    new = ["_words", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    value = F.coalesce(F.col(f"_row.{text}"), F.lit(""))
    # The given columns stay in one, so that none can have the name of a step's result.
    rows = (docs.select(F.struct("*").alias("_row")).withColumns({
        "_words": _once(split_words(value)), "_lines": F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD)),
        "n_symbols": F.length(F.regexp_replace(value, r"[^#*$%&|<>]+", "")).cast("long")})
        .withColumns({"n_words": F.size("_words").cast("long"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                      "word_chars": F.aggregate("_words", F.lit(0).cast("long"), lambda s, w: s + F.length(w)),
                      "_hash": _once(F.transform("_words", lambda w: F.xxhash64(w)))}).drop("_lines"))
    window = F.transform("_hash", lambda h, i: F.xxhash64(h, F.get("_hash", i + 1), F.get("_hash", i + 2)))
    return (rows.withColumn("_windows", _once(F.when(F.col("n_words") > 3, F.slice(window, 1, F.col("n_words").cast("int") - 2))))
            .withColumn("_places", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.ceil(F.log2(F.size("_windows") + 1)).cast("int")))
            .withColumn("_keyed", _once(F.when(F.col("_places").isNotNull(), F.sort_array(F.transform(
                "_windows", lambda h, i: F.call_function("shiftleft", h, F.col("_places")).bitwiseOR(i.cast("long")))))))
            .withColumn("n_repeat_words", F.coalesce(_repeated_words(), F.lit(0)).cast("long"))
            .select(*[F.col("_row").getField(c).alias(c) for c in docs.columns if c not in new], *new))


def _repeated_words() -> Column:
    """Words in windows whose hash occurs again; ``_keyed`` has the hashes in order, each with its place in the low bits."""
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_places")) - 1
    place = lambda key: key.bitwiseAND(low).cast("int")
    pairs = F.zip_with("_keyed", F.slice("_keyed", 2, F.size("_keyed")), lambda a, b: F.when(
        F.get("_windows", place(a)) == F.get("_windows", place(b)), F.array(place(a), place(b))))
    begins = F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(begins, start, lambda s, i: F.struct((s["n"] + i + 3 - F.greatest(i, s["end"])).alias("n"), (i + 3).alias("end")))["n"]


def _bucket(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(BUCKETS)).cast("int")


def _word_buckets(word: Column, before: Column) -> list[Column]:
    """The hash buckets of a word's ending, and of its pair with the word before it (an empty one for the first)."""
    return [_bucket(F.right(word, F.lit(3))), _bucket(word, before)]


def ngram_counts(docs: DataFrame, text: str) -> DataFrame:
    """``bucket`` and ``count`` over whole texts. Words become rows before they are hashed, which Spark compiles."""
    words = docs.select(_once(split_words(F.coalesce(F.col(text), F.lit("")))).alias("words"))
    pairs = words.select(F.explode(F.arrays_zip("words", F.concat(F.array(F.lit("")), "words").alias("before"))).alias("at")).where("at.words IS NOT NULL")
    buckets = F.array(*_word_buckets(F.col("at.words"), F.col("at.before")))
    return pairs.select(F.explode(buckets).alias("bucket")).groupBy("bucket").count()


def _may_be_in(docs: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The documents whose key's hash is also that of one of ``keys``, by a bitmap of fixed size."""
    spot = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    maps = keys.groupBy(F.bitmap_bucket_number(spot).alias("_map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(spot)).alias("_bits"))
    place = F.bitmap_bit_position(spot)
    byte = F.conv(F.hex(F.substring(F.col("_bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    # At most FILTER_BITS / 32768 + 1 rows of four kilobytes.
    return (docs.join(F.broadcast(maps), F.bitmap_bucket_number(spot) == F.col("_map"))
            .where(F.call_function("shiftright", byte, (place % 8).cast("int")).bitwiseAND(F.lit(1)) == 1).select(*docs.columns))


def ratio_table(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> Column:
    """An array of the log ratio of each bucket, as a constant column.

    The corpus side counts every document, the trusted side every one whose key is in ``trusted``. Without
    trusted documents all ratios are 0.
    """
    docs = docs.select(key, text)
    picked = trusted.select(key).where(F.col(key).isNotNull()).distinct()
    # Only texts that pass the filter are moved for the join, which is planned alike for few and for many keys.
    sides = {"corpus": docs, "target": _may_be_in(docs, picked, key).join(picked.hint("merge"), key, "left_semi")}
    counts = {}
    for side, rows in sides.items():
        # One row for each bucket at most.
        counts[side] = {r["bucket"]: r["count"] for r in ngram_counts(rows, text).collect()}
    return F.split(F.lit(",".join(f"{r:.4f}" for r in log_ratios(counts["target"], counts["corpus"]))), ",").cast("array<float>")


def log_ratios(target: dict[int, int], corpus: dict[int, int]) -> list[float]:
    """The logarithm of the trusted over the corpus probability of each bucket, with half an n-gram more in each."""
    if not target:
        return [0.0] * BUCKETS
    total = [sum(side.values()) + 0.5 * BUCKETS for side in (target, corpus)]
    return [math.log((target.get(i, 0) + 0.5) / total[0] / (corpus.get(i, 0) + 0.5) * total[1]) for i in range(BUCKETS)]


def apply_quality_rules(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text",
                        least_ratio: float = LEAST_RATIO, least_words: int = 50, most_repeats: int = 50) -> DataFrame:
    """Append the counts of ``with_text_rules``, base_failed, log_ratio and kept.

    base_failed: fewer than ``least_words`` words, or over ``most_repeats`` percent of them in repeated
    windows. kept: not base_failed and a log_ratio of ``least_ratio`` or more. Texts without words have log_ratio 0.
    """
    ratios = ratio_table(docs, trusted, key, text)
    rows = with_text_rules(docs, text)
    ratio = lambda word, before: sum(F.get(ratios, b) for b in _word_buckets(word, before))
    # The last word has none after it, so the list of words before is cut to the same length.
    before = F.slice(F.concat(F.array(F.lit("")), "_words"), 1, F.size("_words"))
    total = F.aggregate(F.zip_with("_words", before, ratio), F.lit(0.0), lambda s, r: s + r)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    return (rows.withColumns({"log_ratio": _once(F.when(F.col("n_words") > 0, total / (2 * F.col("n_words"))).otherwise(0.0)), "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= least_ratio)).drop("_words"))


def document_quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts and verdict of the quality rules for every document; documents labelled as good are the trusted ones."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    trusted = spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1")
    return apply_quality_rules(docs, trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")
