"""Read raw tables with their fixed schemas.

A table named ``t`` lives at ``<base_dir>/t.parquet`` (a file or a folder of
part files) or, for CSV deliveries, ``<base_dir>/t.csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysentry.schemas import SCHEMAS

#: Stands for null while text is parsed. Unicode reserves this code point for such use within a program.
_NULL = "\ufdd0"


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def table_files(spark: SparkSession, path: str) -> list[str]:
    """The path, time of change and size of each of a table's files."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listFiles(folder, True)
    found = []
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append(f"{status.getPath()} {status.getModificationTime()} {status.getLen()}")
    return found


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Parquet scan of one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan of comma-separated text with a header line and the declared schema (no inference pass).

    Nothing between two commas is null, two quotes are empty text. Quoted text may hold commas, line breaks and
    doubled quotes, and keeps its spaces. Times may have up to six digits after the second; they have no zone.
    A value that doesn't fit its type is an error. One task reads each file, so that line breaks in texts are
    told from those between rows: large deliveries should come in several files.
    """
    return (spark.read.schema(SCHEMAS[name])
            .option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
            .option("multiLine", True).option("lineSep", "\n").option("escape", '"')
            .option("nullValue", _NULL).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").option("dateFormat", "yyyy-MM-dd")
            .csv(path))
