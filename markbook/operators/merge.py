"""Merging the gradebooks of two schools whose ids, logins and class names overlap."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook import schema
from markbook.sources.tables import Gradebook

#: Columns whose texts must stay unique, by table.
NAMES = {"users": "login", "class_groups": "name"}


def id_columns(table: str) -> dict[str, str]:
    """Each column of ``table`` that holds ids, with the table that those ids belong to."""
    refs = {col: parent for child, col, parent, _ in schema.FOREIGN_KEYS if child == table}
    return refs if table == "grades" else {"id": table} | refs


def _id_ranges(book: Gradebook) -> dict[str, tuple[int, int]]:
    """Per table, the smallest and largest id that it or any reference to it holds."""
    parts = []
    for name, df in book.items():
        ends = [F.struct(F.lit(parent).alias("tbl"), F.min(c).alias("low"), F.max(c).alias("high")) for c, parent in id_columns(name).items()]
        parts.append(df.agg(F.array(*ends).alias("ends")).select(F.inline("ends")))
    rows = reduce(DataFrame.union, parts).groupBy("tbl").agg(F.min("low"), F.max("high")).collect()
    return {tbl: (low, high) for tbl, low, high in rows if low is not None}


def _free_mark(texts: DataFrame) -> int:
    """The smallest number m for which no text ends in ``~m.`` and digits, nor does so for a larger m."""
    used = F.regexp_extract("text", r"~([0-9]{1,18})\.[0-9]+\z", 1)
    last = texts.agg(F.max(F.when(used != "", used.cast("bigint")))).first()[0]
    return 1 if last is None else last + 1


def _renamed(ours: DataFrame, theirs: DataFrame, column: str) -> DataFrame:
    """``theirs``, its ids already new, with every text that another row of either table has made unique."""
    text = lambda df: df.select(F.col(column).alias("text"))
    both = text(ours).union(text(theirs))
    shared = both.where("text IS NOT NULL").groupBy("text").count().where("count > 1").select(F.col("text").alias(column), F.lit(True).alias("_shared"))
    ending = F.concat(F.lit(f"~{_free_mark(both)}."), F.col("id").cast("string"))
    most = schema.MAX_LENGTH["users" if column == "login" else "class_groups"][column]
    fresh = F.concat(F.substring(F.col(column), F.lit(1), most - F.char_length(ending)), ending)
    return (theirs.join(shared, column, "left").withColumn(column, F.when(F.col("_shared"), fresh).otherwise(F.col(column)))
            .select(*theirs.columns))


def merge_gradebooks(ours: Gradebook, theirs: Gradebook) -> tuple[Gradebook, DataFrame]:
    """(merged gradebook, new ids of ``theirs``): all rows of both, those of ``ours`` unchanged.

    Every id of the second gradebook, and every reference to it, moves up by one distance per table, past
    all ids and references of the first.  References to missing rows thus still lead nowhere, and no join
    is needed.  Ids whose new value would pass 64 bits end the job with an error.  A login or class name
    that two rows would share ends in ``~<number>.<new id>`` for the second school.

    The new ids have the columns tbl, old_id, new_id and name (the login or class name as merged).
    """
    first, second = _id_ranges(ours), _id_ranges(theirs)
    distance = {t: max(first.get(t, (0, 0))[1], 0) + 1 - low for t, (low, _) in second.items()}
    moved: dict[str, DataFrame] = {}
    keys = []
    for name, df in theirs.items():
        ids = {c: F.col(c) + F.lit(distance.get(parent, 0)) for c, parent in id_columns(name).items()}
        moved[name] = df.select(*[ids.get(c, F.col(c)).alias(c) for c in df.columns])
        text: Column = F.lit(None).cast("string")
        if name in NAMES:
            moved[name] = _renamed(ours.table(name), moved[name], NAMES[name])
            text = F.col(NAMES[name])
        if name != "grades":
            keys.append(moved[name].select(F.lit(name).alias("tbl"), (F.col("id") - F.lit(distance.get(name, 0))).alias("old_id"),
                                           F.col("id").alias("new_id"), text.alias("name")))
    merged = ours.with_tables(**{name: df.unionByName(moved[name]) for name, df in ours.items()})
    return merged, reduce(DataFrame.union, keys)
