"""Pack tokenized documents into sequences of fixed length with little padding.

Each task keeps a fixed number of open windows. A piece of a document goes to the window that it
fills best; if none has room, the fullest is closed. What is still open at the end of the tasks
is merged, a bounded number of windows at a time.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from paysentry.llm.text import Texts, text_chunks
from paysentry.llm.tokens import words, worker_tokenizer
from paysentry.session import checkpoint_root
from paysentry.sources.tables import table_path

PIECE_FIELDS = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
#: Sequence numbers of a task begin at its number times this.
TASK_SEQUENCES = 1 << 36
#: Tasks whose open windows are merged together.
MERGED_TASKS = 64


class OpenWindows:
    """At most ``limit`` windows with room, ordered by the room left."""

    def __init__(self, length: int, limit: int, first_id: int):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.rooms: list[tuple[int, int]] = []  # (room left, window)

    def place(self, size: int) -> tuple[int, int]:
        """The window that a piece goes to, and its offset there."""
        at = bisect_left(self.rooms, (size, -1))
        if at < len(self.rooms):
            room, window = self.rooms.pop(at)
        else:
            if len(self.rooms) == self.limit:
                self.rooms.pop(0)
            room, window = self.length, self.next_id
            self.next_id += 1
        if room > size:
            insort(self.rooms, (room - size, window))
        return window, self.length - room


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 2, open_windows: int = 64,
                   key: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece of a document: where it comes from, its ids and its place in a sequence.

    A document's ids are the tokenizer's for the whole text and then ``end_id``; a null or empty text
    has the latter only. Longer documents are cut at each ``length`` ids. Sequences are filled from
    offset 0 without gaps and padded at the end. Columns: ``key``, start, length, ids_crc32,
    doc_tokens, sequence_id, offset, and with ``with_ids`` the ids as little-endian unsigned 32-bit values.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    schema = StructType([docs.select(key).schema[0], *(StructField(n, LongType()) for n in PIECE_FIELDS),
                         StructField("room", LongType()), *[StructField("ids", BinaryType())] * with_ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_path, words)
        task = TaskContext.get().partitionId()
        windows = OpenWindows(length, open_windows, task * TASK_SEQUENCES)
        for chunk in text_chunks(batches, text):
            ids, bounds = tokenizer.ids(Texts(chunk.column(text)))
            rows: list[tuple] = []
            took: list[int] = []
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = np.append(ids[a:b], end_id).astype("<u4")
                for start in range(0, len(own), length):
                    part = own[start:start + length].tobytes()
                    window, offset = windows.place(len(part) // 4)
                    rows.append((start, len(part) // 4, zlib.crc32(part), len(own), window, offset, None, *[part] * with_ids))
                    took.append(i)
            columns = [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 7 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays([chunk.column(key).take(pa.array(took)), *columns], schema.names)
        left = {"sequence_id": [w for _, w in windows.rooms], "room": [r for r, _ in windows.rooms]}
        yield pa.RecordBatch.from_arrays(
            [pa.array(left[f.name], pa.int64()) if f.name in left else pa.nulls(len(windows.rooms), t.type)
             for f, t in zip(schema, to_arrow(schema))], schema.names)

    # Task numbers go into the result, so it is stored before it is used twice.
    packed = docs.select(key, text).mapInArrow(run, schema).checkpoint()
    moved = (packed.where("room is not null")
             .select("sequence_id", "room", F.expr(f"sequence_id div {TASK_SEQUENCES * MERGED_TASKS}").alias("merged"))
             .groupBy("merged").applyInArrow(lambda t: merge_windows(t, length), "sequence_id long, new_id long, shift long"))
    return (packed.where("room is null").drop("room").join(moved, "sequence_id", "left")
            .withColumns({"sequence_id": F.coalesce("new_id", "sequence_id"),
                          "offset": F.col("offset") + F.coalesce("shift", F.lit(0))})
            .select(key, *PIECE_FIELDS, *["ids"] * with_ids))


def to_arrow(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def merge_windows(left: pa.Table, length: int) -> pa.Table:
    """Put the contents of half-filled windows together, the fullest first, each where it fits best."""
    rows = sorted(zip(left["room"].to_pylist(), left["sequence_id"].to_pylist()))
    rooms: list[tuple[int, int]] = []
    out = []
    for room, window in rows:
        size = length - room
        at = bisect_left(rooms, (size, -1))
        free, target = rooms.pop(at) if at < len(rooms) else (length, window)
        insort(rooms, (free - size, target))
        out.append((window, target, length - free))
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("sequence_id", "new_id", "shift"), zip(*out))})


def packed_documents_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return pack_documents(docs, path, with_ids=False)
