"""Audit of the gradebook against its declared constraints, and repair of its references.

One row per violation: (tbl, rule, key_text).  The rules come from ``schema``: primary keys,
unique columns, never-null columns, text lengths and foreign keys.  All of them run as one job (a
union).  ``repair_gradebook`` makes tables whose references all hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook import schema
from markbook.sources.tables import Gradebook


def _key_text(table: str) -> Column:
    keys = schema.PRIMARY_KEYS[table]
    return F.concat_ws("/", *[F.col(k).cast("string") for k in keys])


def _rows(df: DataFrame, table: str, rule: str | Column) -> DataFrame:
    r = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(F.lit(table).alias("tbl"), r.alias("rule"), _key_text(table).alias("key_text"))


def _all_set(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def with_dangling(book: Gradebook, table: str, columns: list[str] | None = None) -> DataFrame:
    """The table with a flag ``_lost_<column>`` for each of its references (or of ``columns``): whether
    it names a row that doesn't exist.  A null names none."""
    df = book.table(table)
    for child, col, parent, pcol in schema.FOREIGN_KEYS:
        if child == table and (columns is None or col in columns):
            ids = (book.table(parent).select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
                   .withColumn(f"_has_{col}", F.lit(True)))
            df = df.join(ids, col, "left").withColumn(f"_lost_{col}", F.col(col).isNotNull() & F.col(f"_has_{col}").isNull())
            df = df.drop(f"_has_{col}")
    return df


def check_integrity(book: Gradebook) -> DataFrame:
    """Every key, uniqueness, not-null, length and reference violation of the eight tables.

    What a row breaks by itself or by its references is found in one pass over its table; only
    repeated keys and values take further ones, over those columns alone.
    """
    parts: list[DataFrame] = []
    for table, df in book.items():
        broken = {f"not_null:{c}": F.col(c).isNull() for c in schema.NOT_NULL[table]}
        broken |= {f"length:{c}": F.char_length(c) > n for c, n in schema.MAX_LENGTH.get(table, {}).items()}
        broken |= {f"foreign_key:{c}": F.col(f"_lost_{c}") for child, c, _, _ in schema.FOREIGN_KEYS if child == table}
        rules = F.array_compact(F.array(*[F.when(bad, F.lit(rule)) for rule, bad in broken.items()]))
        rows = with_dangling(book, table).withColumn("_rules", rules).where(F.size("_rules") > 0)
        parts.append(_rows(rows.withColumn("_rule", F.explode("_rules")), table, F.col("_rule")))
        keys = list(schema.PRIMARY_KEYS[table])
        dup_keys = (df.where(_all_set(keys)).groupBy(*keys).count().where(F.col("count") > 1))
        parts.append(_rows(dup_keys, table, "primary_key"))
        for rule, cols in schema.UNIQUE.get(table, ()):
            cols = list(cols)
            repeated = (df.where(_all_set(cols)).groupBy(*cols).count()
                        .where(F.col("count") > 1).select(*cols))
            parts.append(_rows(df.join(repeated, cols, "left_semi"), table, rule))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- repair -----------------------------------------------------------------------------------

#: References that are emptied when their row is missing; a row with any other such reference goes.
CLEARED = ("students", "group_id")


def repair_table(book: Gradebook, table: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(what stays, the deleted rows in full, changes) of one table, given the tables it refers to.

    ``changes`` has a row (tbl, id, id2, change) for every deleted row and every emptied reference.
    """
    columns = book.table(table).columns
    rows = with_dangling(book, table)
    lost = [f"_lost_{c}" for child, c, _, _ in schema.FOREIGN_KEYS if child == table and (table, c) != CLEARED]
    gone = F.lit(False)
    for flag in lost:
        gone = gone | F.col(flag)
    cleared = F.col(f"_lost_{CLEARED[1]}") if table == CLEARED[0] else F.lit(False)
    keep = [F.when(~cleared, F.col(c)).alias(c) if (table, c) == CLEARED else F.col(c) for c in columns]
    keys = [*schema.PRIMARY_KEYS[table], None][:2]
    change = F.when(gone, F.lit("deleted")).when(cleared, F.lit("group_cleared"))
    changes = rows.where(gone | cleared).select(
        F.lit(table).alias("tbl"), F.col(keys[0]).alias("id"),
        (F.col(keys[1]) if keys[1] else F.lit(None)).cast("bigint").alias("id2"), change.alias("change"))
    return rows.where(~gone).select(*keep), rows.where(gone).select(*columns), changes


def repair_gradebook(book: Gradebook) -> tuple[Gradebook, dict[str, DataFrame], DataFrame]:
    """One consistent gradebook from tables that were exported apart: (book, deleted rows by table,
    changes).

    A row goes when it refers to a row that is missing or goes itself, so tables are repaired after
    those they refer to; a student whose class is missing stays without one.
    """
    deleted, changes = {}, []
    for table in schema.TABLE_NAMES:  # listed so that every table follows those it refers to
        if any(child == table for child, *_ in schema.FOREIGN_KEYS):
            kept, deleted[table], changed = repair_table(book, table)
            book = book.with_tables(**{table: kept})
            changes.append(changed)
    out = changes[0]
    for c in changes[1:]:
        out = out.unionByName(c)
    return book, deleted, out


def _integrity_sql() -> str:
    def row(table: str, rule: str) -> str:
        keys = schema.PRIMARY_KEYS[table]
        key = " || '/' || ".join(f"CAST({k} AS VARCHAR)" for k in keys)
        return f"SELECT '{table}' AS tbl, '{rule}' AS rule, {key} AS key_text FROM {table}"

    parts = []
    for table in schema.TABLE_NAMES:
        keys = ", ".join(schema.PRIMARY_KEYS[table])
        set_ = " AND ".join(f"{k} IS NOT NULL" for k in schema.PRIMARY_KEYS[table])
        parts.append(f"{row(table, 'primary_key')} WHERE {set_} GROUP BY {keys} "
                     f"HAVING COUNT(*) > 1")
        for c in schema.NOT_NULL[table]:
            parts.append(f"{row(table, 'not_null:' + c)} WHERE {c} IS NULL")
        for rule, cols in schema.UNIQUE.get(table, ()):
            cs = ", ".join(cols)
            nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
            parts.append(f"{row(table, rule)} WHERE ({cs}) IN (SELECT ({cs}) FROM {table} "
                         f"WHERE {nn} GROUP BY {cs} HAVING COUNT(*) > 1)")
        for c, n in schema.MAX_LENGTH.get(table, {}).items():
            parts.append(f"{row(table, 'length:' + c)} WHERE length({c}) > {n}")
    for table, col, parent, pcol in schema.FOREIGN_KEYS:
        parts.append(f"{row(table, 'foreign_key:' + col)} WHERE {col} IS NOT NULL AND {col} "
                     f"NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)")
    return "\nUNION ALL\n".join(parts)


# Plain SQL of the integrity audit over the tables, built from the same constraint lists, for
# tests.
INTEGRITY_SQL = _integrity_sql()

REPAIR_SQL = """
WITH s AS (SELECT *, user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) AS gone,
                  group_id IS NOT NULL AND group_id NOT IN (SELECT id FROM class_groups) AS cleared FROM students),
l AS (SELECT *, course_id NOT IN (SELECT id FROM courses) OR group_id NOT IN (SELECT id FROM class_groups) AS gone FROM lessons)
SELECT 'students' AS tbl, id, NULL::BIGINT AS id2, CASE WHEN gone THEN 'deleted' ELSE 'group_cleared' END AS change
FROM s WHERE gone OR cleared
UNION ALL SELECT 'teachers', id, NULL, 'deleted' FROM teachers WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'teacher_courses', id, NULL, 'deleted' FROM teacher_courses
  WHERE teacher_id NOT IN (SELECT id FROM users) OR course_id NOT IN (SELECT id FROM courses)
     OR group_id NOT IN (SELECT id FROM class_groups)
UNION ALL SELECT 'lessons', id, NULL, 'deleted' FROM l WHERE gone
UNION ALL SELECT 'grades', student_id, lesson_id, 'deleted' FROM grades
  WHERE student_id NOT IN (SELECT id FROM s WHERE NOT gone) OR lesson_id NOT IN (SELECT id FROM l WHERE NOT coalesce(gone, false))
"""
