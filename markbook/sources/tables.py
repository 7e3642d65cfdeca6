"""Reading the gradebook tables and the request logs with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from markbook import schema


@dataclass(frozen=True)
class Gradebook:
    """The eight gradebook tables as DataFrames.  Changes return a new Gradebook."""

    users: DataFrame
    class_groups: DataFrame
    students: DataFrame
    teachers: DataFrame
    courses: DataFrame
    teacher_courses: DataFrame
    lessons: DataFrame
    grades: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Gradebook":
        return replace(self, **tables)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system the session can reach."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def read_table(spark: SparkSession, folder: str, name: str, struct: T.StructType) -> DataFrame:
    """``folder/name.parquet`` read with the declared schema; an absent table reads as empty."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if path_exists(spark, path):
        return spark.read.schema(struct).parquet(path)
    return spark.createDataFrame([], struct)


def load_gradebook(spark: SparkSession, folder: str) -> Gradebook:
    """The eight tables of a gradebook folder, each with its declared column names and types."""
    return Gradebook(**{n: read_table(spark, folder, n, s) for n, s in schema.TABLES.items()})


def gradebook_from(tables: dict[str, DataFrame]) -> Gradebook:
    """A Gradebook from DataFrames of any origin (JDBC, another format), cast to the schema."""
    out = {}
    for name, struct in schema.TABLES.items():
        df = tables[name]
        out[name] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in struct])
    return Gradebook(**out)


def read_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the request logs (mark_edits, admin_requests, login_attempts).

    Request bodies are parsed per row, which is CPU-bound; a journal log stored in fewer file splits
    than the cluster has cores is spread over all cores first.  The other logs hold plain passwords,
    so their rows stay in the tasks that read them.
    """
    log = read_table(spark, folder, name, schema.LOGS[name])
    return spread(log) if name == "mark_edits" else log


def spread(df: DataFrame) -> DataFrame:
    """``df`` repartitioned over the default parallelism when its scan has fewer splits."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def load_summary(book: Gradebook) -> DataFrame:
    """What was loaded: per table, its row count and the rows with a null in a never-null column.

    Nothing is dropped or altered; the eight counts run as one job.
    """
    parts = []
    for name, df in book.items():
        bad = None
        for c in schema.NOT_NULL[name]:
            bad = F.col(c).isNull() if bad is None else (bad | F.col(c).isNull())
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"),
                            F.count(F.when(bad, 1)).alias("null_count"))
                     .select(F.lit(name).alias("table_name"), "row_count", "null_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _load_summary_sql() -> str:
    parts = []
    for name in schema.TABLE_NAMES:
        bad = " OR ".join(f"{c} IS NULL" for c in schema.NOT_NULL[name])
        parts.append(f"SELECT '{name}' AS table_name, COUNT(*) AS row_count, "
                     f"COUNT(*) FILTER (WHERE {bad}) AS null_count FROM {name}")
    return "\nUNION ALL\n".join(parts)


# Plain SQL of the load report over the tables (views named like the tables), for tests.
LOAD_SUMMARY_SQL = _load_summary_sql()
