"""Writing results: versioned gradebook folders, side outputs and JSON exports.

Parquet folders offer no atomic multi-table commit, so a gradebook version is a new folder that
holds the eight tables and, written last, a ``_COMPLETE`` marker.  Readers take the latest
version with the marker and therefore see all eight tables of one version or none of them.
Inputs are never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook import schema
from markbook.operators.integrity import repair_table
from markbook.session import new_location
from markbook.sources.tables import Gradebook, path_exists

COMPLETE = "_COMPLETE"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_marker(spark: SparkSession, folder: str, text: str) -> None:
    p, fs = _fs(spark, f"{folder}/{COMPLETE}")
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def write_table(df: DataFrame, kind: str) -> str:
    """Write ``df`` as Parquet to a fresh folder below the shared folder; return the folder."""
    path = new_location(df.sparkSession, kind)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_side_output(df: DataFrame, kind: str) -> str:
    """Write a side output (rejected requests and the like) to a fresh folder."""
    return write_table(df, kind)


def save_gradebook(spark: SparkSession, book: Gradebook, kind: str = "gradebook") -> DataFrame:
    """Write all eight tables under one new version folder, then mark it complete.

    Returns (table_name, row_count, version), the counts read back from what was written.
    """
    root = new_location(spark, kind)
    version = root.rsplit("/", 1)[-1]
    for name, df in book.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}.parquet")
    counts = []
    for name in schema.TABLE_NAMES:
        c = spark.read.parquet(f"{root}/{name}.parquet").count()
        counts.append((name, c, version))
    _write_marker(spark, root, "\n".join(f"{n}\t{c}" for n, c, _ in counts))
    return spark.createDataFrame(counts, "table_name string, row_count bigint, version string")


def write_change_set(spark: SparkSession, kind: str, book: Gradebook, tables: list[str],
                     rejected: DataFrame | None = None) -> str:
    """Write the changed tables of a batch (and its rejected requests) under one new folder,
    then mark it complete.  Returns the folder."""
    root = new_location(spark, kind)
    for name in tables:
        book.table(name).write.mode("errorifexists").parquet(f"{root}/{name}.parquet")
    if rejected is not None:
        rejected.write.mode("errorifexists").parquet(f"{root}/rejected.parquet")
    _write_marker(spark, root, "\n".join(tables))
    return root


def save_repaired(spark: SparkSession, book: Gradebook) -> DataFrame:
    """Write the repaired gradebook as one new version, with ``deleted/<table>.parquet`` and
    ``changes.parquet`` beside the tables; return the changes.

    Each table is judged by the written tables that it refers to, so no check is computed twice.
    """
    root = new_location(spark, "repaired")
    for name in schema.TABLE_NAMES:
        if any(child == name for child, *_ in schema.FOREIGN_KEYS):
            kept, deleted, changes = repair_table(book, name)
            deleted.write.mode("errorifexists").parquet(f"{root}/deleted/{name}.parquet")
            changes.write.mode("append").parquet(f"{root}/changes.parquet")
        else:
            kept = book.table(name)
        kept.write.mode("errorifexists").parquet(f"{root}/{name}.parquet")
        book = book.with_tables(**{name: spark.read.schema(schema.TABLES[name]).parquet(f"{root}/{name}.parquet")})
    _write_marker(spark, root, "\n".join(schema.TABLE_NAMES))
    return spark.read.parquet(f"{root}/changes.parquet")


def latest_complete_version(spark: SparkSession, parent: str) -> str | None:
    """The newest version folder under ``parent`` that carries the completion marker."""
    p, fs = _fs(spark, parent)
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
                   reverse=True)
    for n in names:
        if path_exists(spark, f"{parent}/{n}/{COMPLETE}"):
            return f"{parent}/{n}"
    return None


def export_json(df: DataFrame, kind: str) -> str:
    """Write ``df`` as JSON lines (nulls written as JSON null) to a fresh folder."""
    path = new_location(df.sparkSession, kind)
    df.write.option("ignoreNullFields", "false").json(path)
    return path


def export_text(df: DataFrame, kind: str) -> str:
    """Write a one-column DataFrame of JSON texts as JSON lines files to a fresh folder."""
    path = new_location(df.sparkSession, kind)
    df.write.text(path)
    return path


def json_records(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Key columns plus ``record``: the whole row as one JSON object text, nulls kept."""
    body = F.to_json(F.struct(*[F.col(c) for c in df.columns]),
                     {"ignoreNullFields": "false"})
    return df.select(*key_columns, body.alias("record"))
