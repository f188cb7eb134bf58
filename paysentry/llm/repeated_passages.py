"""Passages that occur in several documents, word for word or with small changes.

1. Seeds: hashes of six words out of seven in a row, the middle one left out, at every place. Texts that
   differ in every fourth word still share them. Those that occur only once are sorted out first, by a
   filter of fixed size. Pairs of seeds up to 40 words apart are seeds too: the lines of a passage may have
   their first occurrences in different texts.
2. Each seed is matched with its first occurrence in the corpus only, so a passage in many documents
   gives as many matches, not pairs of all of them.
3. Matches between two texts that lie in the same order in both are chained; a Fenwick tree finds the
   best predecessor of each, less a cost for the words between. Chains are split at long gaps.
4. The words of each chain, even of a single match, are aligned, which gives the passage's bounds and its
   similarity. A chain that is not similar enough as a whole is split at its longest gap.

Seeds are matched, and passages aligned, a part at a time in large tables, so that only a part of the shuffled rows is on disk.

Documents with the same text are handled as one text; all but the first are reported as whole copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField
from pyspark.sql.window import Window

from paysentry.llm.near_duplicates import FILTER_BITS
from paysentry.llm.text import NOT_SPACE, Texts, mix, text_chunks, with_text_columns
from paysentry.session import checkpoint_root, fresh_dir
from paysentry.sources.tables import table_path

#: The words that a seed compares, counted from its place, and how many of them are in a row at its beginning.
SEED = (0, 1, 2, 4, 5, 6)
SEED_WORDS = len(SEED)
SEED_SPAN = SEED[-1] + 1
SEED_RUN = 3
#: Seeds are dealt by their first bits when the repeated ones are looked for.
PART_BITS = 10
GAP_COST = 0.1
#: Chains are split where more words than this lie between two matches.
LONGEST_GAP = 40
#: How many words after a seed the other seed of a pair begins: from the first number on, before the second.
PAIR_REACH = (12, 40)
#: Seeds are stored in so many slices by their hash. A round matches as many slices as have about ROUND_SEEDS seeds, one at least.
SLICES, ROUND_SEEDS = 8, 4_000_000
#: Passages are aligned in so many rounds at most, as every round reads the texts again.
ALIGN_ROUNDS = 2


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """The seed that begins at each word, but the last six."""
    size = max(len(words) - SEED_SPAN + 1, 0)
    total = np.zeros(size, np.uint64)
    for k in SEED:
        total = mix(total + words[k:size + k])
    return total


def seed_pairs(place: np.ndarray, seeds: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of every third seed (by its hash), and a hash of each with the smallest seed that follows it in PAIR_REACH words.

    Two texts that share both seeds are matched even if each alone occurs first in some other text.
    ``text`` is the number of the text that each seed lies in; ``place`` rises.
    """
    if not len(place):
        return place, seeds
    none = np.iinfo(np.uint64).max
    near, far = PAIR_REACH
    at = place + text * far  # leaves room between the texts
    least = np.full(int(at[-1]) + 2 * far, none)
    least[at] = seeds
    width, span = far - near, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    second = least[at + near]
    chosen = np.flatnonzero((seeds % np.uint64(3) == 0) & (second != none))
    return chosen, mix(seeds[chosen] * np.uint64(0x9E3779B97F4A7C15) + second[chosen])


def _text_seeds(words: np.ndarray, bounds: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of the texts that ``wanted`` marks, and whether each lies in one of them. Text i has the words from bounds[i] on."""
    found = seed_hashes(words)
    end = np.repeat(np.where(wanted, bounds[1:], 0), np.diff(bounds))[:len(found)]
    return found, np.arange(len(found)) + SEED_SPAN <= end


def _new_texts(texts: Texts, seen: set[int]) -> np.ndarray:
    """Which texts are not in ``seen``; they are added to it."""
    new = []
    for own in texts.hashes(texts.offsets[:-1], texts.offsets[1:]).tolist():
        new.append(own not in seen)
        seen.add(own)
    return np.array(new, bool)


def _first_of_repeats(place: np.ndarray, seeds: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the seeds that do not occur among the last LONGEST_GAP words before them in the same text, and the words
    from each to the end of its last repetition. ``place`` rises.

    A word or line repeated over and over would match one place of another text as often. Its first
    occurrence is enough, as the alignment goes on from there.
    """
    order = np.argsort(seeds, kind="stable")
    new = np.ones(len(seeds), bool)
    new[1:] = (np.diff(seeds[order]) != 0) | (np.diff(place[order]) > LONGEST_GAP) | (np.diff(text[order]) != 0)
    first = order[new]
    return first, place[order[np.append(new[1:], True)[:len(new)]]] - place[first] + SEED_SPAN


def _filter_bits(seeds: np.ndarray) -> np.ndarray:
    """Each seed's bit in the filter of repeated seeds, which has a stretch for each part."""
    size = FILTER_BITS >> PART_BITS
    return (seeds >> np.uint64(64 - PART_BITS)).astype(np.int64) * size + (seeds & np.uint64(size - 1)).astype(np.int64)


def repeated_seeds(texts: DataFrame) -> np.ndarray:
    """A filter of fixed size with the bits of all seeds that occur more than once in the column ``text``.

    Of each seed a task sends two occurrences at most, so a very frequent one is no more work than others.
    """
    size = FILTER_BITS >> PART_BITS
    seen: set[int] = set()  # each task begins with an empty one

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            part = Texts(chunk.column("text"))
            starts, ends = part.spans(NOT_SPACE)
            found, inside = _text_seeds(part.hashes(starts, ends, lower=True), part.bounds(starts), _new_texts(part, seen))
            found = np.sort(found[inside])
            third = np.zeros(len(found), bool)
            third[2:] = found[2:] == found[:-2]
            found = found[~third]
            edges = np.searchsorted(found >> np.uint64(64 - PART_BITS), np.arange((1 << PART_BITS) + 1, dtype=np.uint64)).astype(np.int32) * 4
            keys = pa.Array.from_buffers(pa.binary(), 1 << PART_BITS, [None, pa.py_buffer(edges.tobytes()), pa.py_buffer(found.astype(np.uint32).tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(1 << PART_BITS, dtype=np.int32)), keys], ["part", "keys"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((n, keys) for batch in batches for n, keys in zip(batch.column("part").to_pylist(), batch.column("keys").to_pylist()))
        for n, group in groupby(rows, lambda row: row[0]):
            keys = np.sort(np.frombuffer(b"".join(k for _, k in group), np.uint32))
            bits = np.zeros(size, bool)
            bits[keys[1:][keys[1:] == keys[:-1]] & np.uint32(size - 1)] = True
            yield pa.RecordBatch.from_pydict({"part": pa.array([n], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    marks = (texts.select("text").mapInArrow(deal, "part int, keys binary").repartition("part").sortWithinPartitions("part")
             .mapInArrow(mark, "part int, bits binary"))
    bits = np.zeros((1 << PART_BITS, size // 8), np.uint8)
    for row in _stored(marks).collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def thin(x: np.ndarray, y: np.ndarray) -> tuple[list[int], list[int]]:
    """The matches (x, y) without repetitions, by x; of matches at neighbouring words every seventh and the last."""
    order = np.lexsort((x, y - x))
    x, y = x[order], y[order]
    new = np.ones(len(x), bool)
    new[1:] = (np.diff(x) != 0) | (np.diff(y) != 0)
    x, y = x[new], y[new]
    first = np.ones(len(x), bool)
    first[1:] = (np.diff(x) != 1) | (np.diff(y) != 1)
    nth = np.arange(len(x))
    nth -= np.maximum.accumulate(np.where(first, nth, 0))
    keep = (nth % SEED_SPAN == 0) | np.append(first[1:], True)
    x, y = x[keep], y[keep]
    order = np.lexsort((y, x))
    return x[order].tolist(), y[order].tolist()


def chain(x: list[int], y: list[int]) -> list[list[int]]:
    """Numbers of the matches (x[i], y[i]) in each chain; x and y rise along a chain. The matches are sorted by x.

    A chain scores SEED_WORDS for a match, less GAP_COST for each word that it moves on in either text.
    """
    rank = {v: i + 1 for i, v in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(rank) + 1)  # best score so far, plus the place's cost, by rank of y
    score, before = [0.0] * len(x), [-1] * len(x)
    waiting: list[int] = []
    for i in range(len(x)):
        if waiting and x[waiting[0]] < x[i]:  # matches at the same place of x don't follow each other
            for j in waiting:
                entry, at = (score[j] + GAP_COST * (x[j] + y[j]), j), rank[y[j]]
                while at < len(tree):
                    tree[at] = max(tree[at], entry)
                    at += at & -at
            waiting = []
        best, at = (0.0, -1), rank[y[i]] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (x[i] + y[i])
        score[i], before[i] = (SEED_WORDS + gain, best[1]) if best[1] >= 0 and gain > 0 else (float(SEED_WORDS), -1)
        waiting.append(i)
    out, used = [], [False] * len(x)
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        part: list[int] = []
        while i >= 0 and not used[i]:
            used[i] = True
            if part and max(x[part[-1]] - x[i], y[part[-1]] - y[i]) > LONGEST_GAP + SEED_WORDS:
                out.append(part[::-1])
                part = []
            part.append(i)
            i = before[i]
        if part:
            out.append(part[::-1])
    return out


def _extension(x: np.ndarray, y: np.ndarray) -> tuple[int, int]:
    """How far two texts go on alike, and how many of these words are equal; a different word costs two equal ones."""
    size = min(len(x), len(y))
    same = x[:size] == y[:size]
    total = np.cumsum(np.where(same, 1, -2))
    best = int(total.argmax()) + 1 if size and total.max() > 0 else 0
    return best, int(same[:best].sum())


def _common(x: np.ndarray, y: np.ndarray) -> int:
    """Length of the longest common subsequence of two short arrays, a row of bits at a time."""
    if len(x) == len(y) and (x == y).all():
        return len(x)
    places: dict[int, int] = {}
    for i, v in enumerate(x.tolist()):
        places[v] = places.get(v, 0) | 1 << i
    row = full = (1 << len(x)) - 1
    for v in y.tolist():
        hit = row & places.get(v, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(x) - row.bit_count()


def _between(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray) -> tuple[int, int, int]:
    """Where a chain's last match ends in both texts, and how many words from the first match on are equal and in order."""
    equal, end_x, end_y = 0, int(at_x[0]), int(at_y[0])
    for i, j in zip(at_x.tolist(), at_y.tolist()):
        if min(i - end_x, j - end_y) < 0:  # overlaps the last match
            skip = max(end_x - i, end_y - j)
            i, j = i + skip, j + skip
            if skip >= SEED_RUN:
                continue
        else:
            skip = 0
        equal += _common(x[end_x:i], y[end_y:j]) + SEED_RUN - skip
        end_x, end_y = i + SEED_RUN - skip, j + SEED_RUN - skip
    return end_x, end_y, equal


def align(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray) -> tuple[int, int, int, int, float]:
    """Bounds of a passage in both texts, and the share of its words that are equal and in order.

    ``at_x`` and ``at_y`` are the places of a chain's matches.
    """
    end_x, end_y, equal = _between(x, y, at_x, at_y)
    left, before = _extension(x[:at_x[0]][::-1], y[:at_y[0]][::-1])
    right, after = _extension(x[end_x:], y[end_y:])
    start_x, start_y, end_x, end_y = int(at_x[0]) - left, int(at_y[0]) - left, end_x + right, end_y + right
    return start_x, end_x, start_y, end_y, (before + equal + after) / max(end_x - start_x, end_y - start_y)


def _common_starts(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Lengths of the longest common subsequences of the first 0, 1, 2 and so on words of both."""
    size = min(len(x), len(y))
    places: dict[int, int] = {}
    for i, v in enumerate(x[:size].tolist()):
        places[v] = places.get(v, 0) | 1 << i
    row = full = (1 << size) - 1
    out = [0]
    for i, v in enumerate(y[:size].tolist(), 1):
        hit = row & places.get(v, 0)
        row = ((row + hit) | (row - hit)) & full
        out.append(i - (row & (1 << i) - 1).bit_count())
    return np.array(out)


def align_at_least(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray, least_words: int,
                   percent: int) -> tuple[int, int, int, int, float] | None:
    """The best bounds with ``least_words`` or more at ``percent`` similarity, if there are any.

    Unlike ``align`` it goes on over stretches that are less alike, and over added and missing words. At least
    half the words up to either end are alike, from wherever one counts, so unrelated words don't fill up a short passage.
    """
    end_x, end_y, equal = _between(x, y, at_x, at_y)
    begin_x, begin_y = int(at_x[0]), int(at_y[0])
    sides = [(x[max(begin_x - least_words, 0):begin_x][::-1], y[max(begin_y - least_words, 0):begin_y][::-1]),
             (x[end_x:end_x + least_words], y[end_y:end_y + least_words])]
    before, after = (_common_starts(*side) for side in sides)
    if 100 * (equal + before[-1] + after[-1]) < percent * least_words:
        return None
    more = np.arange(len(before))[:, None] + np.arange(len(after))
    same, size = before[:, None] + after + equal, more + max(end_x - begin_x, end_y - begin_y)
    ends = [np.maximum.accumulate(gain := 2 * side - np.arange(len(side))) == gain for side in (before, after)]
    score = np.where(ends[0][:, None] & ends[1] & (more + end_x - begin_x >= least_words) & (100 * same >= percent * size), 3 * same - 2 * size, np.iinfo(np.int64).min)
    left, right = map(int, np.unravel_index(score.argmax(), score.shape))
    if score[left, right] == np.iinfo(np.int64).min:
        return None
    return begin_x - left, end_x + right, begin_y - left, end_y + right, float(same[left, right] / size[left, right])


def similar_parts(x: np.ndarray, y: np.ndarray, at_x: np.ndarray, at_y: np.ndarray, least_words: int,
                  percent: int) -> Iterator[tuple[int, int, int, int, float]]:
    """Bounds and similarity of the chain's passage or, if it is not similar enough, of its parts between the longest gaps."""
    waiting = [(0, len(at_x))]
    while waiting:
        i, j = waiting.pop()
        found = align(x, y, at_x[i:j], at_y[i:j])
        similar = 100 * found[4] >= percent
        if not similar or found[1] - found[0] < least_words:
            found = align_at_least(x, y, at_x[i:j], at_y[i:j], least_words, percent)
        if found:
            yield found
        elif not similar and j - i > 1:
            cut = i + 1 + int(np.maximum(np.diff(at_x[i:j]), np.diff(at_y[i:j])).argmax())
            waiting += [(i, cut), (cut, j)]


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains of the matches of each pair of texts, from rows sorted by pair and place."""
    names = ["text_a", "text_b", "at_a", "at_b"]
    types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    pair: tuple[int, int] | None = None
    held: list[tuple[np.ndarray, np.ndarray]] = []  # the matches of this pair so far
    rows: list[tuple] = []

    def finish() -> None:
        if held:
            x, y = thin(*map(np.concatenate, zip(*held)))  # copies of a text that several tasks have read repeat its matches
            rows.extend((*pair, [x[i] for i in part], [y[i] for i in part]) for part in chain(x, y))
            held.clear()

    def found() -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(names)
        rows.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        a, b, x, y = (batch.column(c).to_numpy() for c in ("text_a", "text_b", "x", "y"))
        cuts = [0, *(np.flatnonzero((np.diff(a) != 0) | (np.diff(b) != 0)) + 1).tolist(), len(a)]
        for i, j in zip(cuts, cuts[1:]):
            if j > i:
                if pair != (int(a[i]), int(b[i])):
                    finish()
                    pair = int(a[i]), int(b[i])
                held.append((x[i:j], y[i:j]))
        yield found()
    finish()
    yield found()


def _stored(rows: DataFrame) -> DataFrame:
    """A checkpoint of the rows; the shuffled files behind it are removed at once instead of when Spark's driver next tidies up."""
    return _free_shuffles(rows.sparkSession, lambda: rows.select("*").checkpoint())


def _free_shuffles(spark: SparkSession, run: Callable[[], DataFrame | None]) -> DataFrame | None:
    """Run a query and remove its shuffled files as soon as it ends."""
    conf, name = spark.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return run()
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def _in_filter(spark: SparkSession, keys: DataFrame, column: str) -> Column:
    """Whether ``column`` may be among that of ``keys``: never false for one that is. The filter's size is fixed."""
    bit = F.pmod(column, F.lit(FILTER_BITS)) + 1
    marks = keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("n")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in marks.collect():
        bits[(row["n"] - 1) * 4096:row["n"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    shared = spark.sparkContext.broadcast(bits)

    @F.pandas_udf("boolean")
    def listed(values):
        at = values.to_numpy() % FILTER_BITS
        import pandas as pd

        return pd.Series((shared.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return listed(column)


def _matches(seeded: DataFrame) -> DataFrame:
    """Each place of a seed with the seed's first place in another text. ``seeded`` has the arrays ``seed`` and ``place``."""
    places = (seeded.select("content", F.explode(F.arrays_zip("seed", "place")).alias("s"))
              .select("content", "s.seed", F.col("s.place").alias("x")))
    # The first text is found by a sum on each side of the shuffle, so counting a seed of very many texts is spread over all tasks.
    # It is stored, so that the join reads both sides as they are and can split a frequent seed.
    sources = (places.groupBy("seed").agg(F.max("content").alias("last"), F.min("content").alias("text_b"), F.min_by("x", "content").alias("y"))
               .where("last <> text_b").drop("last"))
    sources = _stored(sources)
    return (places.where(_in_filter(seeded.sparkSession, sources, "seed")).join(sources, "seed").where("content <> text_b")
            .select(F.col("content").alias("text_a"), "text_b", "x", "y"))


def _aligned(source: DataFrame, chains: DataFrame, least_words: int, percent: int) -> DataFrame:
    """The passages that the chains' words give, with the bounds in characters of both texts."""
    reach = max(LONGEST_GAP, least_words)  # a passage may go on so far, at least, from its only match
    low = lambda at: F.greatest(F.element_at(at, 1) - reach, F.lit(0))
    piece = lambda n: F.struct(F.col(f"text_{n}").alias("content"), F.lit(n).alias("side"), low(f"at_{n}").alias("low"),
                               (F.element_at(f"at_{n}", -1) + SEED_SPAN + reach).alias("high"))
    pieces = chains.select("chain", F.explode(F.array(piece("a"), piece("b"))).alias("p")).select("chain", "p.*")
    texts = source.select("text", "content").where(_in_filter(source.sparkSession, pieces, "content")).dropDuplicates(["content"])
    # A text in very many chains is read for some of them at a time.
    asked = pieces.groupBy("content", F.pmod(F.xxhash64("chain"), F.lit(256)).alias("part")).agg(
        F.collect_list(F.struct("chain", "side", "low", "high")).alias("pieces"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "text"):
            _, first, text_of = np.unique(chunk.column("content").to_numpy(), return_index=True, return_inverse=True)
            texts = Texts(chunk.column("text").take(pa.array(first)))
            starts, ends = texts.spans(NOT_SPACE)
            bounds, before = texts.bounds(starts), texts.code_points()
            origin = before[texts.offsets[:-1]]
            wanted = chunk.column("pieces")
            row = np.repeat(text_of, wanted.value_lengths().to_numpy())
            chains_of, side, low, high = wanted.flatten().flatten()
            low, high = (np.minimum(bounds[row] + v.to_numpy(), bounds[row + 1]) for v in (low, high))
            begin, end = starts[low], ends[high - 1]
            data = memoryview(texts.data)
            words_there = pa.array([data[i:j].tobytes() for i, j in zip(begin.tolist(), end.tolist())], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([chains_of, side, pa.array(before[begin] - origin[row], pa.int64()), words_there], ["chain", "side", "origin", "words"])

    words_of = asked.join(texts, "content").select("content", "text", "pieces").mapInArrow(
        cut, "chain long, side string, origin long, words string")
    both = words_of.groupBy("chain").agg(*(F.max(F.when(F.col("side") == n, F.struct("origin", "words"))).alias(n) for n in "ab"))
    shifted = lambda n: F.transform(f"at_{n}", lambda p: p - low(f"at_{n}")).alias(f"at_{n}")
    aligned = chains.join(both, "chain").select("text_a", "text_b", shifted("a"), shifted("b"), *(
        F.col(f"{n}.{c}").alias(f"{c}_{n}") for n in "ab" for c in ("origin", "words")))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = {n: (c.offsets.to_numpy(), c.values.to_numpy()) for n in "ab" for c in [batch.column(f"at_{n}")]}
            part = {}
            for n in "ab":
                texts = Texts(batch.column(f"words_{n}"))
                starts, ends = texts.spans(NOT_SPACE)
                before = texts.code_points()
                shift = batch.column(f"origin_{n}").to_numpy() - before[texts.offsets[:-1]]
                part[n] = texts.hashes(starts, ends, lower=True), before[starts], before[ends], texts.bounds(starts), shift
            (hash_a, begin_a, finish_a, bounds_a, shift_a), (hash_b, begin_b, finish_b, bounds_b, shift_b) = part["a"], part["b"]
            rows = []
            for i in range(batch.num_rows):
                u, v = int(bounds_a[i]), int(bounds_b[i])
                for a, b, c, d, similar in similar_parts(hash_a[u:bounds_a[i + 1]], hash_b[v:bounds_b[i + 1]], *(
                        values[offsets[i]:offsets[i + 1]] for offsets, values in at.values()), least_words, percent):
                    rows.append((i, begin_a[u + a] + shift_a[i], finish_a[u + b - 1] + shift_a[i],
                                 begin_b[v + c] + shift_b[i], finish_b[v + d - 1] + shift_b[i], b - a, similar))
            if rows:
                row, *found = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_a").take(pa.array(row)), batch.column("text_b").take(pa.array(row)),
                     *(pa.array(np.array(c, np.int64)) for c in found[:5]), pa.array(found[5], pa.float64())], names)

    names = ["text_a", "text_b", "start", "end", "source_start", "source_end", "n_words", "similarity"]
    shared = aligned.mapInArrow(
        passages, "text_a long, text_b long, start long, end long, source_start long, source_end long, n_words long, similarity double")
    # Parts of a passage that were chained apart are found within one another.
    within = lambda p, q: (p != q) & (p["start"] >= q["start"]) & (p["end"] <= q["end"]) & (p["source_start"] >= q["source_start"]) & (p["source_end"] <= q["source_end"])
    return (shared.groupBy("text_a", "text_b").agg(F.collect_list(F.struct(*names[2:])).alias("all")).withColumn("all", F.array_distinct("all"))
            .select("text_a", "text_b", F.explode(F.filter("all", lambda p: ~F.exists("all", lambda q: within(p, q)))).alias("p"))
            .select("text_a", "text_b", "p.*"))


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 50, percent: int = 75) -> DataFrame:
    """Passages of ``least_words`` or more that a document shares with an earlier one, at ``percent`` similarity or more.

    Columns: ``key``, start and end (characters), source_id, source_start, source_end, n_words and
    similarity. The source has the first occurrence; of documents with equal texts, the one with the smallest
    key counts. Null, empty and short texts give no rows, and repeated rows one for each repetition.
    Where a word or line is repeated over and over, a passage may end ``least_words`` after its first occurrence.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("content")).where(F.col(text).isNotNull())

    repeated = spark.sparkContext.broadcast(repeated_seeds(source))
    seen: set[int] = set()  # each task begins with an empty one

    def find_seeds(column: pa.Array) -> list[pa.Array]:
        texts = Texts(column)
        starts, ends = texts.spans(NOT_SPACE)
        words, bounds = texts.hashes(starts, ends, lower=True), texts.bounds(starts)
        found, again = _text_seeds(words, bounds, _new_texts(texts, seen))  # copies of a text give their seeds once
        bit = _filter_bits(found)
        again &= (repeated.value[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
        place, hashes = np.flatnonzero(again), found[again]
        text_of = np.searchsorted(bounds, place, "right")
        first, length = _first_of_repeats(place, hashes, text_of)
        long = first[length >= least_words]  # matched with one another, not with a short repetition
        paired, pairs = seed_pairs(place, hashes, text_of)
        new = np.isin(paired, first)
        place, hashes = (np.concatenate(c) for c in ((place[first], place[long], place[paired[new]]), (hashes[first], mix(~hashes[long]), pairs[new])))
        order = np.argsort(place, kind="stable")
        place, hashes = place[order], hashes[order]
        columns = [pa.array(np.diff(bounds), pa.int32()), pa.array(np.diff(np.searchsorted(place, bounds)), pa.int32())]
        part = ((hashes >> np.uint64(32)) % np.uint64(SLICES)).astype(np.uint8)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(SLICES + 1))
        for i, j in zip(cuts, cuts[1:]):
            own = order[i:j]
            offsets = np.searchsorted(place[own], bounds)
            at = place[own] - np.repeat(bounds[:-1], np.diff(offsets))
            columns += [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v)) for v in (hashes[own].view(np.int64), at.astype(np.int32))]
        return columns

    folder = fresh_dir(checkpoint_root(spark), "repeated-passages")

    def remove(name: str) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    slices = [StructField(f"{c}_{n}", ArrayType(t)) for n in range(SLICES) for c, t in (("seed", LongType()), ("place", IntegerType()))]
    seeded = with_text_columns(source.withColumn("length", F.length("text")), [StructField("words", IntegerType()), StructField("seeds", IntegerType()), *slices],
                               find_seeds, keep=["key", "content", "length"])
    each = F.array(*(F.struct(F.lit(n).alias("slice"), F.col(f"seed_{n}").alias("seed"), F.col(f"place_{n}").alias("place")) for n in range(SLICES)))
    rows = seeded.select("key", "content", "length", "words", "seeds", F.inline(each))
    rows.write.partitionBy("slice").parquet(f"{folder}/seeds")
    seeded = spark.read.schema(rows.schema).parquet(f"{folder}/seeds")
    about = _stored(seeded.where("slice = 0").select("key", "content", "length", "words", "seeds"))
    first = about.groupBy("content").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
    rounds = min(SLICES, 1 + (about.agg(F.sum("seeds")).first()[0] or 0) // ROUND_SEEDS)
    for n in range(rounds):
        own = range(n, SLICES, rounds)
        _free_shuffles(spark, lambda: _matches(seeded.where(F.col("slice").isin(*own))).write.parquet(f"{folder}/matches/{n}"))
        for i in own:
            remove(f"seeds/slice={i}")
    remove("seeds")
    matches = spark.read.parquet(*(f"{folder}/matches/{n}" for n in range(rounds)))
    chains = _stored(matches.repartition("text_a", "text_b").sortWithinPartitions("text_a", "text_b", "x", "y")
                     .mapInArrow(_chains, "text_a long, text_b long, at_a array<int>, at_b array<int>")
                     .withColumn("chain", F.monotonically_increasing_id()))
    remove("matches")
    rounds = min(rounds, ALIGN_ROUNDS)
    parts = [_stored(_aligned(source, chains.where(F.pmod("text_a", F.lit(rounds)) == n), least_words, percent)) for n in range(rounds)]
    shared = reduce(DataFrame.unionByName, parts)

    partial = (shared.join(first.select(F.col("content").alias("text_a"), F.col("first").alias(key)), "text_a")
               .join(first.select(F.col("content").alias("text_b"), F.col("first").alias("source_id")), "text_b"))
    # Of equal rows with the smallest key, one is the first and the others are copies of it.
    order = F.row_number().over(Window.partitionBy("content", "key").orderBy("length"))
    copies = (about.where(F.col("words") >= least_words).drop("seeds").withColumn("nth", order)
              .join(first.where("copies > 1"), "content").where((F.col("nth") > 1) | ~F.col("key").eqNullSafe(F.col("first"))))
    columns = [key, "start", "end", "source_id", "source_start", "source_end", "n_words", "similarity"]
    whole = copies.select(F.col("key").alias(key), F.lit(0).cast("long").alias("start"), F.col("length").cast("long").alias("end"),
                          F.col("first").alias("source_id"), F.lit(0).cast("long").alias("source_start"), F.col("length").cast("long").alias("source_end"),
                          F.col("words").cast("long").alias("n_words"), F.lit(1.0).alias("similarity"))
    return partial.select(*columns).unionByName(whole)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that a document shares with another, and where."""
    return repeated_passages(spark.read.parquet(table_path(data_dir, "documents")))
