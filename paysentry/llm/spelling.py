"""Group the spelling variants of a corpus's words: a rare word that is one edit from a much more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into the other. That is so exactly
if the lengths of their common beginning and common end reach the longer word's length less one. The words are
held as matrices of code points, a row each, and blocks of them are compared pair by pair of blocks.

One edit leaves the first or the last half of the longer word as it is. Blocks are therefore made of words that
have such a half in common, and only the words of one group of halves meet. A group that is too large for one
block is cut, and each pair of its blocks is a task's work of its own. Nothing is kept for each pair of words
but sums for each word and block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.llm.text import text_chunks
from paysentry.session import checkpoint_root

#: Latin letters, with those of the Latin-1 range (and the two signs within it).
LETTERS = "[A-Za-zÀ-ÿ]+"
#: Words of a block, and the characters that a block of very long words holds.
BLOCK_WORDS, BLOCK_CHARS = 512, 1 << 20


def word_counts(docs: DataFrame, text: str = "text", pattern: str = LETTERS) -> DataFrame:
    """``word`` and its number of occurrences ``n`` in whole texts, with A-Z taken as a-z. Null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(pattern).findall
        words: Counter = Counter()
        for chunk in text_chunks(batches, text):
            for value in chunk.column(text).to_pylist():
                # Bytes are lower-cased in ASCII only.
                words.update(find((value or "").encode().lower().decode()))
            if len(words) > 200_000:
                yield _counts(words)
                words.clear()
        yield _counts(words)

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(words: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])


def spelling_variants(counts: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """The words of ``counts`` (``word``, ``n``) with their usual forms.

    Words shorter than ``min_length`` or rarer than ``min_count`` are left out. Returns ``word``; ``form``, its
    most frequent near word (of equally frequent ones the first in code-point order) if that is at least
    ``factor`` times as frequent, else null; ``root``, where the forms lead in the end, or the word itself; ``n``;
    ``n_near``, its number of near words; ``form_n``.

    Null words are left out, rows of one word are added up, and further columns are ignored.
    """
    if factor < 2:
        raise ValueError("forms must be more frequent than their variants")  # so that they can't lead in circles
    checkpoint_root(counts.sparkSession)
    words = (counts.groupBy("word").agg(F.sum("n").alias("n"))
             .where((F.length("word") >= min_length) & (F.col("n") >= min_count)).checkpoint())
    near = near_words(words)
    best = F.col("best_n") >= factor * F.col("n")
    forms = (words.join(near, "word", "left")
             .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                     F.when(best, F.col("best")).alias("form"), F.when(best, F.col("best_n")).alias("form_n")).checkpoint())
    return (forms.join(_roots(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def near_words(words: DataFrame) -> DataFrame:
    """For each distinct word of ``words`` (``word``, ``n``) that has near ones: ``n_near`` and the most frequent, ``best``, ``best_n``."""
    length = F.length("word")
    # As the longer word of a pair, or as the one that may be shorter by one.
    longer = F.explode(F.array(length, length + 1)).alias("longer")
    rows = words.select("word", "n", longer).select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("front"))
    half = F.floor(F.col("longer") / 2).cast("int")
    key = F.when(F.col("front"), F.left("word", half)).otherwise(F.right("word", half))
    # Rare halves share a block; their number grows with that of the words.
    groups = max(1, words.count() // BLOCK_WORDS)
    rows = rows.withColumn("grp", F.pmod(F.xxhash64(key), F.lit(groups)).cast("long"))
    group = ["longer", "front", "grp"]
    room = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.lit(BLOCK_CHARS) / F.col("longer"))))
    blocks = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("rows")).select(*group, F.ceil(F.col("rows") / room).alias("blocks"))
    block = F.pmod(F.xxhash64("word", F.lit(1)), F.col("blocks"))
    dealt = (rows.join(blocks, group).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select(*group, F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                     (F.col("block") <= F.col("other")).alias("left"), "word", "n"))
    found = dealt.groupBy(*group, "i", "j").applyInPandas(_compare_blocks, "word string, n_near long, best string, best_n long")
    # The most frequent wins, then the first in code-point order.
    rank = F.struct(-F.col("best_n"), F.col("best"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(rank).alias("top"))
            .select("word", "n_near", F.col("top.best").alias("best"), (-F.col("top.col1")).alias("best_n")))


def _matrix(words: list[str], width: int, front: bool) -> np.ndarray:
    """Code points in rows, from the left or the right, padded with zeros."""
    padded = "".join((w.ljust if front else w.rjust)(width, "\0") for w in words)
    return np.frombuffer(padded.encode("utf-32-le"), np.uint32).reshape(len(words), width)


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many columns from the first on are equal, for each row of ``a`` with each of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    total = np.zeros(same.shape, np.int32)
    for x, y in zip(a.T, b.T):
        same &= (x[:, None] == y[None, :]) & (x[:, None] != 0)
        if not same.any():
            break
        total += same
    return total


def near_pairs(left: list[str], right: list[str], longer: int, front: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places of near words in two blocks whose longer word has ``longer`` characters.

    With ``front``, only pairs with an equal first half count, else only the others: each pair is found once.
    """
    start = _common(_matrix(left, longer, True), _matrix(right, longer, True))
    end = _common(_matrix(left, longer, False)[:, ::-1], _matrix(right, longer, False)[:, ::-1])
    sizes = np.maximum.outer([len(w) for w in left], [len(w) for w in right])
    return np.nonzero((sizes == longer) & (start < sizes) & (start + end >= longer - 1) & ((start >= longer // 2) == front))


def _compare_blocks(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of a pair of blocks that has near words in it, their number and the most frequent."""
    longer, front, i, j = (rows[c].iloc[0] for c in ("longer", "front", "i", "j"))
    # A word of a block that is compared with itself comes once.
    a, b = (rows, rows) if i == j else (rows[rows["left"]], rows[~rows["left"]])
    x, y = near_pairs(a["word"].tolist(), b["word"].tolist(), int(longer), bool(front))
    pairs = [(a, x, b, y)] if i == j else [(a, x, b, y), (b, y, a, x)]
    links = pd.concat([pd.DataFrame({"word": p["word"].to_numpy()[s], "best": q["word"].to_numpy()[t], "best_n": q["n"].to_numpy()[t]})
                       for p, s, q, t in pairs])
    links = links.sort_values(["best_n", "best"], ascending=[False, True])
    return links.groupby("word", sort=False).agg(n_near=("best", "size"), best=("best", "first"), best_n=("best_n", "first")).reset_index()


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each word with a form. The way to go doubles with each join, as forms grow in number."""
    ways = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ways.where("moved").isEmpty():
            return ways.select("word", "root")
        ways = ways.select("word", "root")
