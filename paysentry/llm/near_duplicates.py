"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

1. A document becomes the set of its five-word shingles and a sketch of it: for each of 128 hash
   functions the smallest value, stored as its leading-zero count and eleven mantissa bits.
   Documents with equal sets are one class from here on, however many copies there are.
2. Bands of four registers put similar classes into common buckets. Within a bucket, classes are
   linked by the Jaccard similarity that their registers estimate, less what chance collisions add.
   The margin is wide, so a group of linked classes holds every true link of its members.
3. Within each group the links are confirmed on full sets. Two classes that are linked through
   others need no comparison, so work does not grow with the number of pairs in a group of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField
from pyspark.sql.window import Window

from paysentry.operators.components import connected_components
from paysentry.llm.text import NOT_SPACE, Texts, mix, shingles, text_chunks, with_text_columns
from paysentry.session import checkpoint_root
from paysentry.sources.tables import table_path

REGISTERS = 128
BAND = 4
MANTISSA_BITS = 11
#: Estimates fall short of the true similarity by less than this, but for one case in a million.
MARGIN = 0.19
#: Shingles of a group that one task compares with as many others.
BLOCK_SHINGLES = 2_000_000
#: Bits of the filter that picks the texts which are read again; a fixed size, as it is broadcast.
FILTER_BITS = 1 << 26

_random = np.random.Generator(np.random.PCG64(7))
_FACTORS = (_random.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)[:, None]
_BAND_CODES = _random.integers(0, 2**63, REGISTERS // BAND, dtype=np.uint64)


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    starts, ends = texts.spans(NOT_SPACE)
    words, bounds = texts.hashes(starts, ends, lower=True), texts.bounds(starts).tolist()
    for a, b in zip(bounds, bounds[1:]):
        found = np.sort(shingles(words[a:b], size))
        yield found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def registers(members: np.ndarray) -> np.ndarray:
    """The sketch of a set that isn't empty: leading zeros and mantissa of each hash function's smallest value."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 2048):
        np.minimum(least, ((short[at:at + 2048] ^ _SHIFTS) * _FACTORS).min(axis=1), out=least)
    fraction, exponent = np.frexp(least.astype(np.float64) + 0.5)
    return ((32 - exponent).astype(np.uint16) << MANTISSA_BITS) | ((fraction * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)


def _chance_table() -> np.ndarray:
    """Probability that registers of unrelated sets agree, by the binary logarithms of their sizes."""
    sizes, zeros = 2.0 ** np.arange(33)[:, None], np.arange(34)
    above = np.exp(sizes * np.log1p(-np.minimum(2.0 ** -zeros, 1 - 1e-12)))  # the smallest value is over 2**-zeros
    level = np.diff(above, axis=1)
    return level @ level.T / (1 << MANTISSA_BITS)


_CHANCE = _chance_table()


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity of sets by the share of equal registers, corrected for chance collisions."""
    chance = _CHANCE[np.log2(size_a).astype(int), np.log2(size_b).astype(int)]
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


class Canopies:
    """Links that join all classes of one bucket whose estimated similarity is ``least`` or more.

    A class is compared with the centres so far and becomes one itself if none is close to it. By the
    triangle inequality, a partner of a class that is close to a centre lies within a wider ring around
    that centre and is linked to it as well. So only centres are kept, and copies are never compared
    with one another.
    """

    CLOSE = 0.9

    def __init__(self, least: float):
        self.ring = least + self.CLOSE - 1
        self.node: list[int] = []
        self.size: list[int] = []
        self.sketch: list[np.ndarray] = []
        self.group = np.zeros(0, np.int64)  # for each centre, one centre that it is linked with

    def add(self, node: np.ndarray, size: np.ndarray, sketch: np.ndarray) -> list[tuple[int, np.ndarray]]:
        links = []
        left, home = np.arange(len(node)), np.full(len(node), -1)
        centre = 0
        while len(left):
            if centre == len(self.node):
                first, left = left[0], left[1:]
                self.node.append(node[first])
                self.size.append(size[first])
                self.sketch.append(sketch[first])
                self.group = np.append(self.group, centre if home[first] < 0 else self.group[home[first]])
            similar = estimated_similarity(self.sketch[centre], sketch[left], np.array([self.size[centre]]), size[left])
            near = left[similar >= self.ring]
            new = near[home[near] < 0]
            home[new] = centre
            groups = np.unique(self.group[home[near]])
            groups = groups[groups != self.group[centre]]
            links.append((self.node[centre], np.append(node[new], np.array([self.node[g] for g in groups], np.int64))))
            self.group[np.isin(self.group, groups)] = self.group[centre]
            left = left[similar < self.CLOSE]
            centre += 1
        return links


def _bucket_links(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Links of the classes in each bucket, from rows sorted by bucket."""
    last, canopies = None, Canopies(least)  # of the bucket that may go on in the next batch
    for batch in batches:
        bucket, node, size = (batch.column(c).to_numpy() for c in ("bucket", "node", "size"))
        sketch = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        begin = np.append(0, np.flatnonzero(np.diff(bucket)) + 1)
        end = np.append(begin[1:], len(bucket))
        pair = (end - begin == 2) & (bucket[begin] != last) & (end < len(bucket))
        first = begin[pair]
        first = first[estimated_similarity(sketch[first], sketch[first + 1], size[first], size[first + 1]) >= least]
        a, b = [node[first]], [node[first + 1]]
        for i, j in zip(begin[~pair].tolist(), end[~pair].tolist()):
            if bucket[i] != last:
                last, canopies = bucket[i], Canopies(least)
            for centre, near in canopies.add(node[i:j], size[i:j], sketch[i:j]):
                a.append(np.full(len(near), centre))
                b.append(near)
        a, b = np.concatenate(a), np.concatenate(b)
        links = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def _confirm(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The number of the component of each set under links of ``percent`` similarity or more."""
    count, size = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), size)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    by_shingle, begin = owner[order], np.concatenate(([0], np.cumsum(np.bincount(shingle))))
    offset = np.concatenate(([0], np.cumsum(size)))
    component = np.arange(count)
    left = np.ones(count, bool)
    while True:
        members = component[left]
        if not len(members) or (members == members[0]).all():
            return component
        # Take a set that is still outside the largest component: all others are then settled the sooner.
        number = np.bincount(members, minlength=count)
        at = np.flatnonzero(left)[np.argmin(number[members])]
        left[at] = False
        own = shingle[offset[at]:offset[at + 1]]
        length = begin[own + 1] - begin[own]
        posting = np.repeat(begin[own] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        common = np.bincount(by_shingle[posting], minlength=count)
        linked = 100 * common >= percent * (size[at] + size - common)
        joined = np.unique(component[linked])
        if len(joined) > 1:
            component[np.isin(component, joined)] = joined[0]


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75,
                          shingle: int = 5) -> DataFrame:
    """For each document: ``key``, n_shingles, component_id and kept.

    Two documents are linked if their sets of ``shingle``-word sequences (lower-cased A-Z; a shorter
    text is one sequence) have a Jaccard similarity of ``percent`` or more. component_id is the smallest
    key that can be reached over links, the document's own included, and kept marks the document that
    has it. Null, empty and blank texts are linked with nothing. Repeated rows keep a row each and agree
    in all columns. A null key never names a component.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)

    def sketch(column: pa.Array) -> list[pa.Array]:
        size, node, rows = [], [], []
        for members in shingle_sets(Texts(column), shingle):
            size.append(len(members))
            node.append(int.from_bytes(hashlib.blake2b(members.tobytes(), digest_size=8).digest(), "little", signed=True) if len(members) else None)
            rows.append(registers(members).tobytes() if len(members) else None)
        return [pa.array(size, pa.int64()), pa.array(node, pa.int64()), pa.array(rows, pa.binary())]

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    sketched = with_text_columns(source, [StructField("size", LongType()), StructField("node", LongType()), StructField("sketch", BinaryType())],
                                 sketch, keep=["key", "content"]).checkpoint()
    classes = (sketched.where("node is not null").groupBy("node")
               .agg(F.min(F.struct("content", "size", "sketch")).alias("first")).select("node", "first.*").checkpoint())

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([pa.array(mix(rows ^ _BAND_CODES).view(np.int64).ravel()),
                                              pa.array(np.repeat(batch.column("node").to_numpy(), rows.shape[1]))], ["bucket", "node"])

    shared = (classes.select("node", "sketch").mapInArrow(bands, "bucket long, node long")
              .withColumn("n", F.count("*").over(Window.partitionBy("bucket"))).where("n > 1").drop("n"))
    least = percent / 100 - MARGIN
    candidates = (shared.join(classes.select("node", "size", "sketch"), "node").repartition("bucket").sortWithinPartitions("bucket", "node")
                  .mapInArrow(lambda b: _bucket_links(b, least), "a long, b long"))
    groups = connected_components(candidates).withColumnRenamed("component", "grp").checkpoint()
    links = confirmed_links(source, groups.join(classes.select("node", "content", "size"), "node"), percent, shingle)
    found = connected_components(links)

    named = sketched.select("key", "size", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = named.where("component is not null").groupBy("component").agg(F.min("key").alias("component_id"))
    own = F.coalesce("component_id", "key")
    return named.join(smallest, "component", "left").select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), own.alias("component_id"), F.coalesce(F.col("key") == own, F.lit(False)).alias("kept"))


def confirmed_links(source: DataFrame, members: DataFrame, percent: int, shingle: int) -> DataFrame:
    """Links (a, b) that give the true components of the classes in each group.

    A group with more shingles than BLOCK_SHINGLES is cut into blocks, and each pair of blocks is
    compared in a task of its own.
    """
    total = members.groupBy("grp").agg(F.sum("size").alias("total"))
    blocks = (F.floor(F.col("total") / BLOCK_SHINGLES) + 1).cast("int")
    members = members.join(total, "grp").withColumn("blocks", blocks).withColumn("block", F.pmod("node", "blocks").cast("int"))
    bit = F.pmod("content", F.lit(FILTER_BITS))
    marks = (members.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("n"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in marks.collect():  # as many rows as FILTER_BITS has pieces of 32768 bits
        wanted[(row["n"] - 1) * 4096:row["n"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    shared = source.sparkSession.sparkContext.broadcast(wanted)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in batches:
            bits = batch.column("bit").to_numpy()
            own, first = np.unique(batch.column("content").to_numpy(), return_index=True)
            new = first[~np.isin(own, seen)]
            new = np.sort(new[(shared.value[bits[new] >> 3] >> (bits[new] & 7).astype(np.uint8)) & 1 == 1])
            chosen = batch.take(pa.array(new))
            seen = np.union1d(seen, chosen.column("content").to_numpy())
            for chunk in text_chunks([chosen], "text"):
                yield pa.RecordBatch.from_arrays(
                    [chunk.column("content"), pa.array([s.tobytes() for s in shingle_sets(Texts(chunk.column("text")), shingle)], pa.binary())],
                    ["content", "shingles"])

    texts = source.select("text", "content", bit.alias("bit")).mapInArrow(sets, "content long, shingles binary")
    with_sets = members.join(texts, "content").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(table: pd.DataFrame) -> pd.DataFrame:
        table = table.drop_duplicates("node").sort_values("node")
        node = table["node"].to_numpy()
        component = _confirm([np.frombuffer(s, np.uint64) for s in table["shingles"]], percent)
        # The first member of a component stands for it.
        _, first = np.unique(component, return_index=True)
        centre = np.zeros(len(node), np.int64)
        centre[component[first]] = first
        other = centre[component] != np.arange(len(node))
        return pd.DataFrame({"a": node[centre[component]][other], "b": node[other]})

    return (with_sets.select("grp", "node", "shingles", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
            .groupBy("grp", "i", "j").applyInPandas(compare, "a long, b long"))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of each group to keep."""
    return near_duplicate_groups(spark.read.parquet(table_path(data_dir, "documents")))
