"""Loading with declared schemas, missing tables, versioned saves and JSON export."""

import json
import os
import tempfile

from markbook.operators.analytics import report_card
from markbook.sources import sinks
from markbook.sources.tables import load_gradebook, load_summary
from tests.golden import golden_book


def test_missing_table_loads_empty_and_counts_nulls(spark):
    folder = tempfile.mkdtemp(prefix="partial-book-")
    book = golden_book(spark)
    book.users.write.parquet(os.path.join(folder, "users.parquet"))
    book.students.write.parquet(os.path.join(folder, "students.parquet"))
    loaded = load_gradebook(spark, folder)
    counts = {r.table_name: (r.row_count, r.null_count) for r in load_summary(loaded).collect()}
    assert counts["users"] == (10, 0) and counts["students"] == (6, 0)
    assert counts["grades"] == (0, 0) and len(counts) == 8
    assert loaded.grades.schema.simpleString() == "struct<student_id:bigint,lesson_id:bigint,grade:string>"


def test_save_is_versioned_and_complete(spark):
    book = golden_book(spark)
    a = {r.table_name: r for r in sinks.save_gradebook(spark, book, "saved-books").collect()}
    b = {r.table_name: r for r in sinks.save_gradebook(spark, book, "saved-books").collect()}
    assert a["grades"].row_count == 15 and a["users"].row_count == 10
    assert a["grades"].version != b["grades"].version
    from markbook.session import shared_dir
    latest = sinks.latest_complete_version(spark, f"{shared_dir(spark)}/saved-books")
    assert latest.endswith(b["grades"].version)
    assert os.path.exists(os.path.join(latest.replace("file:", ""), sinks.COMPLETE))


def test_json_records_keep_nulls(spark):
    cards = report_card(golden_book(spark))
    rec = sinks.json_records(cards, ["student_id", "course_id"]).where(
        "student_id = 3").first().record
    doc = json.loads(rec)
    assert set(doc) == {"student_id", "course_id", "course_name", "marks", "average",
                        "predicted", "trend"}
    assert doc["trend"] == "none" and doc["marks"][0]["lesson_date"] == "2024-09-09"
    assert doc["marks"][0]["grade"] is None and "grade" in doc["marks"][0]
