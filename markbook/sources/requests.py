"""Parsing the request logs into typed change rows, keeping unreadable requests with a reason.

Bodies are JSON texts.  Each is parsed once (``json_fields.parse``); every rule below is a
column expression over the parsed value, so parsing runs inside the scan stage with no UDF.
Reasons are checked in a fixed order: ``malformed`` (not a JSON object), ``missing_field``
(a required field absent or JSON null), ``bad_type`` (a required field of the wrong JSON type).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions import json_fields as J

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"

# Fields of a journal edit: two ids and the mark text.
EDIT_ID_FIELDS = ("student_id", "lesson_id")
EDIT_TEXT_FIELDS = ("grade",)

# Required body fields per (entity, action) of an administration request: (id fields, text
# fields).  Id fields are JSON integers or strings of ASCII digits; text fields JSON strings.
REQUEST_FIELDS: dict[tuple[str, str], tuple[tuple[str, ...], tuple[str, ...]]] = {
    ("user", "add"): ((), ("login", "password", "role")),
    ("student", "add"): (("group_id",), ("first_name", "last_name", "dob", "login", "password")),
    ("teacher", "add"): ((), ("login", "password", "first_name", "last_name")),
    ("course", "add"): ((), ("name",)),
    ("course", "update"): ((), ("name",)),
    ("group", "add"): ((), ("name",)),
    ("group", "update"): ((), ("name",)),
    ("lesson", "add"): (("course_id", "group_id"), ("lesson_date", "homework")),
    ("load", "add"): (("teacher_id", "course_id", "group_id"), ()),
    ("load", "delete"): (("teacher_id", "course_id", "group_id"), ()),
    ("mark_by_date", "add"): (("student_id", "course_id"), ("lesson_date", "grade")),
    ("password", "update"): ((), ("scope", "password")),
}

# Requests that act on an existing row named by target_id.
TARGETED_ACTIONS = ("update", "delete")
TARGETED_ENTITIES = ("password",)


ALL_ID_FIELDS = tuple(sorted({f for ids, _ in REQUEST_FIELDS.values() for f in ids}))
ALL_TEXT_FIELDS = tuple(sorted({f for _, texts in REQUEST_FIELDS.values() for f in texts}
                               | {"first_name", "last_name", "login", "role", "dob"}))


def _reason(ids: tuple[str, ...], texts: tuple[str, ...]) -> Column:
    """Reason for a body that must be an object holding ``ids`` and ``texts``; null if readable.
    Works on the columns that ``json_fields.extract_fields`` adds."""
    fields = ids + texts
    out = F.when(~F.col("is_object"), F.lit(MALFORMED))
    if fields:
        missing = None
        bad = None
        for f in fields:
            m = J.is_missing(f)
            b = F.col(f).isNull()
            missing = m if missing is None else (missing | m)
            bad = b if bad is None else (bad | b)
        out = out.when(missing, F.lit(MISSING_FIELD)).when(bad, F.lit(BAD_TYPE))
    return out


def parse_mark_edits(mark_edits: DataFrame) -> DataFrame:
    """Every log row (copies kept) as (seq, received_at, editor_user_id, student_id, lesson_id,
    grade, reason); the typed fields are null when the reason is not."""
    x = J.extract_fields(mark_edits.select("seq", "received_at", "editor_user_id", "body"), "body",
                         EDIT_ID_FIELDS, EDIT_TEXT_FIELDS)
    x = x.withColumn("reason", _reason(EDIT_ID_FIELDS, EDIT_TEXT_FIELDS))
    ok = F.col("reason").isNull()
    return x.select("seq", "received_at", "editor_user_id",
                    *[F.when(ok, F.col(f)).alias(f) for f in EDIT_ID_FIELDS + EDIT_TEXT_FIELDS],
                    "reason")


def ingest_mark_edits(mark_edits: DataFrame) -> DataFrame:
    """One typed edit per distinct seq (redeliveries and retries carry the same seq and body).

    Parsing runs first and the narrow typed rows are deduplicated, so the shuffle carries ids
    and a short mark rather than request bodies.
    """
    p = parse_mark_edits(mark_edits)
    return (p.groupBy("seq")
            .agg(F.max(F.struct("reason", "student_id", "lesson_id", "grade")).alias("e"))
            .select("seq", "e.student_id", "e.lesson_id", "e.grade", "e.reason"))


def parse_admin_requests(admin_requests: DataFrame) -> DataFrame:
    """Every request with its typed body fields (one column per field name, plus ``_k_<name>``
    kinds and ``is_object``) and its ``reason`` (null if readable)."""
    df = J.extract_fields(admin_requests, "body", ALL_ID_FIELDS, ALL_TEXT_FIELDS)
    ent, act = F.col("entity"), F.col("action")
    reason = None
    for (e, a), (ids, texts) in REQUEST_FIELDS.items():
        cond = (ent == e) & (act == a)
        r = _reason(ids, texts)
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    # A load is removed by its triple of teacher, course and class, not by an id.
    needs_target = ((act.isin(*TARGETED_ACTIONS) | ent.isin(*TARGETED_ENTITIES))
                    & ~((ent == "load") & (act == "delete")))
    body_reason = reason.otherwise(F.lit(None).cast("string"))
    no_target = needs_target & F.col("target_id").isNull()
    full = (F.when(body_reason == MALFORMED, F.lit(MALFORMED))
            .when(no_target, F.lit(MISSING_FIELD))
            .otherwise(body_reason))
    return df.withColumn("reason", full)


def ingest_admin_requests(admin_requests: DataFrame) -> DataFrame:
    """(seq, entity, action, target_id, reason) for every request; passwords never leave here."""
    return parse_admin_requests(admin_requests).select("seq", "entity", "action", "target_id",
                                                       "reason")


def readable_requests(admin_requests: DataFrame, entity: str, action: str) -> DataFrame:
    """Readable requests of one kind, with their typed body fields."""
    p = parse_admin_requests(admin_requests.where((F.col("entity") == entity)
                                                  & (F.col("action") == action)))
    return p.where(F.col("reason").isNull())


# Plain SQL of the edit-log reading over the tables (views named like the tables), used to test
# the plans above: JSON kinds come from json_type, ids may be integers or digit strings.
MARK_EDIT_FIELDS_SQL = """
WITH p AS (
  SELECT seq, received_at, editor_user_id, body,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj
  FROM mark_edits),
f AS (
  SELECT seq, received_at, editor_user_id, obj,
         CASE WHEN obj THEN json_type(body, '$.student_id') END AS ts,
         CASE WHEN obj THEN json_type(body, '$.lesson_id') END AS tl,
         CASE WHEN obj THEN json_type(body, '$.grade') END AS tg,
         CASE WHEN obj THEN json_extract_string(body, '$.student_id') END AS ss,
         CASE WHEN obj THEN json_extract_string(body, '$.lesson_id') END AS sl,
         CASE WHEN obj THEN json_extract_string(body, '$.grade') END AS sg
  FROM p),
t AS (
  SELECT *,
         CASE WHEN ts IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(ss AS BIGINT)
              WHEN ts = 'VARCHAR' AND regexp_full_match(ss, '[0-9]+') THEN TRY_CAST(ss AS BIGINT)
         END AS sid,
         CASE WHEN tl IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(sl AS BIGINT)
              WHEN tl = 'VARCHAR' AND regexp_full_match(sl, '[0-9]+') THEN TRY_CAST(sl AS BIGINT)
         END AS lid
  FROM f),
r AS (
  SELECT *,
         CASE WHEN NOT obj THEN 'malformed'
              WHEN ts IS NULL OR ts = 'NULL' OR tl IS NULL OR tl = 'NULL' OR tg IS NULL
                   OR tg = 'NULL' THEN 'missing_field'
              WHEN sid IS NULL OR lid IS NULL OR tg <> 'VARCHAR' THEN 'bad_type' END AS reason
  FROM t)
SELECT seq, received_at, editor_user_id,
       CASE WHEN reason IS NULL THEN sid END AS student_id,
       CASE WHEN reason IS NULL THEN lid END AS lesson_id,
       CASE WHEN reason IS NULL THEN sg END AS grade, reason
FROM r
"""

INGEST_MARK_EDITS_SQL = f"""
SELECT DISTINCT seq, student_id, lesson_id, grade, reason FROM ({MARK_EDIT_FIELDS_SQL})
"""
