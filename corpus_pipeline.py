"""Turn raw documents into packed training sequences: filter, de-duplicate, decontaminate, redact, pack.

Each stage takes the documents that the one before it kept, and all but the last return the columns of
the documents table. ``run`` stores every stage's result, so a lost executor costs one stage's share at most.

Decisions hold for rows, not ids: rows without an id, with the id of another, or equal in all columns are judged
each by itself. Null and empty texts pass every filter, and further columns are kept, whatever their names.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysentry.llm.decontamination import contamination
from paysentry.llm.near_duplicates import near_duplicate_groups
from paysentry.llm.packing import pack_documents
from paysentry.llm.personal_data import redact_personal_data
from paysentry.llm.toxicity import fit_toxicity, score_toxicity
from paysentry.session import checkpoint_root, fresh_dir
from paysentry.sources.tables import table_path


def with_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Append ``_row``: each row's file and place there, which stay the same however often tasks are repeated.

    Documents that don't come straight from files are stored first.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")).alias("_row")
    try:
        return docs.select("*", place)
    except AnalysisException:
        folder = fresh_dir(checkpoint_root(spark), "documents")
        docs.write.parquet(folder)
        return spark.read.parquet(folder).select("*", place)


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, limit: float = 0.7) -> DataFrame:
    """Drop documents with a toxicity of ``limit`` or more, by a model fitted to the labelled ones."""
    model = fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    names = [f"_given_{c}" if c in ("toxicity", "toxic_sentences") else c for c in docs.columns]
    return score_toxicity(docs.toDF(*names), model).where(F.col("toxicity") < limit).select(*names).toDF(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id. Those without text stay."""
    rows = with_rows(spark, docs)
    groups = near_duplicate_groups(rows.select(F.struct("doc_id", "_row").alias("key"), "text"), key="key")
    copies = groups.where("NOT kept AND n_shingles > 0").select("key._row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    rows = with_rows(spark, docs)
    hit = contamination(rows.select("_row", "text"), spark.read.parquet(table_path(data_dir, "benchmark")), key="_row").where("n_hit > 0")
    return rows.join(hit.select("_row"), "_row", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind, and count the characters anew."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids in pieces, and each piece's place in sequences of 4096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("toxicity", remove_toxic), ("near_duplicates", remove_near_duplicates), ("decontamination", remove_contaminated),
          ("personal_data", mask_personal_data), ("packing", pack_sequences)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces.

    A stage's files are removed once the next one has stored its own; the packed pieces stay in the checkpoint folder.
    """
    folder = fresh_dir(checkpoint_root(spark), "corpus-pipeline")
    docs, last = spark.read.parquet(table_path(data_dir, "documents")), None
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if last:
            path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{last}")
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
        last = name
    return docs
