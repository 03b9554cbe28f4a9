"""Line parsing, archives, the raw table, reloads and the report sink."""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from datetime import datetime

from pyspark.sql import functions as F

from consent_analytics.model import RAW_COLUMNS, REPORT_COLUMNS
from consent_analytics.operators import cleaning, metrics
from consent_analytics.plans import ingest
from consent_analytics.runtime import work_dir
from consent_analytics.sources import json_lines
from consent_analytics.sources.tables import (
    create_raw_table,
    load_partitions,
    read_raw_table,
    read_report,
    write_report,
)
from tests.helpers import EDGE_ROWS, raw_frame

ARRIVED = datetime(2021, 1, 24, 0, 0, 0)
HOUR = "landing/datehour=2021-01-23-10"

# Delivered lines made up for the tests, including broken ones.
LINES = [
    (f"{HOUR}/a.json", 1, '{"id":"1","user":{"id":7},"datehour":"zz"}'),
    (f"{HOUR}/a.json", 2, "not json"),
    (f"{HOUR}/a.json", 3, ""),
    (f"{HOUR}/a.json", 4, "   "),
    (f"{HOUR}/a.json", 5, '{"ID":"2"}'),
    (f"{HOUR}/a.json", 6, '[{"id":"4"},{"id":"5"}]'),
    (f"{HOUR}/a.json", 7, '{"id":"3","user":"oops"}'),
    (f"{HOUR}/a.json", 8, '{"id":"cut'),
    (f"{HOUR}/b.json", 1, '{"id":"6","type":"pageview"}'),
    (f"{HOUR}/notes.txt", 1, '{"id":"7"}'),
    ("landing/dh-2021-01-23-10/c.json", 1, '{"id":"8"}'),
    ("landing/a=b=c/d.json", 1, '{"id":"9"}'),
]


def _lines(spark):
    return spark.createDataFrame(
        [(p, n, line, ARRIVED) for p, n, line in LINES],
        "file_path string, line_no int, line string, arrived_at timestamp_ntz",
    )


def test_parse_rules(spark):
    rows = json_lines.parse_event_lines(_lines(spark)).collect()
    got = sorted((r["file_path"][-6:], r["line_no"], r["element"], r["id"]) for r in rows)
    assert got == sorted(
        [
            ("a.json", 1, 0, "1"),
            ("a.json", 2, 0, None),
            ("a.json", 5, 0, None),
            ("a.json", 6, 0, "4"),
            ("a.json", 6, 1, "5"),
            ("a.json", 7, 0, "3"),
            ("a.json", 8, 0, None),
            ("b.json", 1, 0, "6"),
        ]
    )
    by_line = {(r["file_path"][-6:], r["line_no"], r["element"]): r for r in rows}
    assert by_line[("a.json", 1, 0)]["user"]["id"] == "7"
    assert by_line[("a.json", 7, 0)]["user"] is None
    assert all(r["datehour"] == "2021-01-23-10" for r in rows)


def test_malformed_counts(spark):
    (row,) = json_lines.malformed_counts(_lines(spark)).collect()
    assert (row["lines"], row["blank_lines"], row["malformed_lines"], row["rows"]) == (9, 2, 2, 8)


def test_path_partitions(spark):
    rows = {r["file_path"]: r for r in json_lines.path_partitions(_lines(spark)).collect()}
    ok = rows[f"{HOUR}/a.json"]
    assert (ok["partition_name"], ok["partition_value"], ok["valid"], ok["is_json"]) == (
        "datehour", "2021-01-23-10", True, True
    )
    assert rows["landing/dh-2021-01-23-10/c.json"]["valid"] is False
    assert rows["landing/a=b=c/d.json"]["partition_name"] is None
    assert rows[f"{HOUR}/notes.txt"]["is_json"] is False


def test_inventory_counts_every_file(spark):
    rows = {r["file_path"]: r for r in json_lines.file_inventory(_lines(spark)).collect()}
    assert rows[f"{HOUR}/notes.txt"]["accepted"] is False
    assert rows[f"{HOUR}/notes.txt"]["rows"] == 1
    assert rows["landing/dh-2021-01-23-10/c.json"]["datehour"] is None
    assert rows[f"{HOUR}/a.json"]["lines"] == 8


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_reload_replaces_only_delivered_hours(spark):
    table = f"{ingest.DATABASE}.raw_events_t{uuid.uuid4().hex[:8]}"
    create_raw_table(spark, table, work_dir(spark, "test_raw"))
    raw = raw_frame(spark, EDGE_ROWS)
    load_partitions(spark, raw, table)
    assert read_raw_table(spark, table).count() == 18
    delivered = raw_frame(spark, [r for r in EDGE_ROWS if r[5].endswith("10")][:2])
    load_partitions(spark, delivered, table)
    after = read_raw_table(spark, table)
    per_hour = {r["datehour"]: r["count"] for r in after.groupBy("datehour").count().collect()}
    assert per_hour == {"2021-01-23-10": 2, "2021-01-23-11": 9}
    assert after.columns == RAW_COLUMNS


def test_report_sink_replaces_old_hours(spark):
    path = work_dir(spark, "test_sink")
    old = metrics.hourly_report(cleaning.clean_events(raw_frame(spark, EDGE_ROWS))).withColumn(
        "datehour", F.lit("2020-01-01-00")
    )
    write_report(old, path)
    report = metrics.hourly_report(cleaning.clean_events(raw_frame(spark, EDGE_ROWS)))
    write_report(report, path)
    back = read_report(spark, path)
    assert back.columns == REPORT_COLUMNS
    assert {r["datehour"] for r in back.collect()} == {"2021-01-23-10", "2021-01-23-11"}
    local = path.replace("file:", "")
    assert sorted(d for d in os.listdir(local) if d.startswith("datehour=")) == [
        "datehour=2021-01-23-10",
        "datehour=2021-01-23-11",
    ]


def test_dynamic_upsert_keeps_other_hours(spark):
    path = work_dir(spark, "test_upsert")
    raw = raw_frame(spark, EDGE_ROWS)
    write_report(metrics.hourly_report(cleaning.clean_events(raw)), path)
    delivered = raw.where(F.col("datehour") == "2021-01-23-11").where(F.col("id") == "e09")
    for _ in range(2):
        ingest.upsert_report_hours(delivered, path)
    rows = read_report(spark, path).collect()
    hours = sorted({r["datehour"] for r in rows})
    assert hours == ["2021-01-23-10", "2021-01-23-11"]
    h11 = [r for r in rows if r["datehour"] == "2021-01-23-11"]
    assert len(h11) == 1 and h11[0]["pageviews"] == 1
    assert len([r for r in rows if r["datehour"] == "2021-01-23-10"]) == 3


def test_delivery_diff_statuses(spark):
    stored = raw_frame(spark, EDGE_ROWS)
    changed = list(EDGE_ROWS[2])
    changed[2] = "consent.asked"
    new_rows = [EDGE_ROWS[0], tuple(changed), ("n1",) + EDGE_ROWS[0][1:]]
    diff = {(r["id"], r["status"]) for r in ingest.delivery_diff(stored, raw_frame(spark, new_rows)).collect()}
    assert ("e01", "same") in diff and ("e02", "changed") in diff and ("n1", "added") in diff
    assert ("e03", "removed") in diff
    assert not any(i == "e09" for i, _ in diff)


def test_clean_merge_rerun_changes_nothing(spark):
    path = work_dir(spark, "test_clean_merge")
    from consent_analytics.plans.events import write_clean_table

    stored = cleaning.clean_events(raw_frame(spark, EDGE_ROWS))
    write_clean_table(stored, path)
    changed = list(EDGE_ROWS[2])
    changed[2] = "consent.asked"
    delivered = cleaning.clean_events(raw_frame(spark, [tuple(changed), ("n1",) + EDGE_ROWS[0][1:]]))
    first = sorted(map(tuple, ingest.merge_clean_table(spark, path, delivered).collect()))
    second = sorted(map(tuple, ingest.merge_clean_table(spark, path, delivered).collect()))
    assert first == second
    by_key = {(r[3], r[0]): r for r in first}
    assert by_key[("2021-01-23-10", "e02")][1] == "consent.asked"
    assert ("2021-01-23-10", "n1") in by_key
    assert len(first) == stored.count() + 1


def test_visitor_snapshot_merge_keeps_newer(spark):
    from datetime import datetime

    path = work_dir(spark, "test_snapshot")
    stored = spark.createDataFrame(
        [
            ("u1", datetime(2021, 1, 23, 10), "a", 1, "2021-01-23-10", "e1"),
            ("u2", datetime(2021, 1, 23, 10), "a", 0, "2021-01-23-10", "e2"),
        ],
        ingest.SNAPSHOT_SCHEMA,
    )
    stored.write.mode("overwrite").parquet(path)
    candidates = spark.createDataFrame(
        [
            ("u1", datetime(2021, 1, 23, 9), "b", 0, "2021-01-23-11", "e9"),
            ("u2", datetime(2021, 1, 23, 10), "a", 1, "2021-01-23-10", "e2"),
            ("u3", datetime(2021, 1, 23, 8), "c", 1, "2021-01-23-08", "e3"),
        ],
        ingest.SNAPSHOT_SCHEMA,
    )
    for _ in range(2):
        merged = {r["user_id"]: (r["domain"], r["user_consent"]) for r in ingest.merge_visitor_snapshot(spark, path, candidates).collect()}
        # An older late event never wins; the same event delivered again replaces; new visitors are added.
        assert merged == {"u1": ("a", 1), "u2": ("a", 1), "u3": ("c", 1)}


def test_json_text_raw_table_round_trip(spark):
    table = f"{ingest.DATABASE}.raw_events_json_{uuid.uuid4().hex[:8]}"
    create_raw_table(spark, table, work_dir(spark, "test_raw_json"), file_format="json")
    raw = raw_frame(spark, EDGE_ROWS)
    load_partitions(spark, raw, table)
    back = read_raw_table(spark, table)
    assert back.columns == RAW_COLUMNS
    assert sorted(map(str, back.collect())) == sorted(map(str, raw.collect()))


def test_folder_scan_and_end_to_end_job(spark):
    import tempfile

    from consent_analytics.plans import job

    root = tempfile.mkdtemp(prefix="hours-")
    # Lines made up for the test, including a malformed one and an array.
    files = {
        "datehour=2021-01-23-10/a.json": [
            '{"id":"1","datetime":"d","type":"pageview","domain":"a.example","user":{"id":"u1","country":"FR","token":null}}',
            "not json",
            "",
            '[{"id":"2","datetime":"d","type":"pageview","domain":"a.example","user":{"id":"u2","country":"FR"}},{"id":"3"}]',
        ],
        "datehour=2021-01-23-10/notes.txt": ['{"id":"9"}'],
        "datehour=2021-01-23-11/b.json": ['{"id":"1","datetime":"d","type":"pageview","domain":"a.example","user":{"id":"u1"}}'],
    }
    for name, lines in files.items():
        os.makedirs(os.path.join(root, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(root, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    scanned = json_lines.read_event_folders(spark, root)
    assert scanned.columns == RAW_COLUMNS
    got = sorted((r["datehour"], r["id"] or "") for r in scanned.collect())
    assert got == [("2021-01-23-10", ""), ("2021-01-23-10", "1"), ("2021-01-23-10", "2"), ("2021-01-23-10", "3"), ("2021-01-23-11", "1")]
    landing = job.raw_events_from(spark, root, "landing")
    assert sorted(map(str, landing.collect())) == sorted(map(str, scanned.collect()))
    out = work_dir(spark, "test_job")
    job.run(spark, root, out)
    report = {(r["datehour"], r["country"]): r["pageviews"] for r in read_report(spark, out).collect()}
    assert report == {("2021-01-23-10", "FR"): 2, ("2021-01-23-11", None): 1}


def test_archive_folder_source(spark):
    import tempfile

    from consent_analytics.plans import job

    root = tempfile.mkdtemp(prefix="zips-")
    with open(os.path.join(root, "b0.zip"), "wb") as f:
        f.write(_zip({"datehour=2021-01-23-10/e.json": '{"id":"1"}\n{"id":"2"}\n', "README.txt": "x"}))
    with open(os.path.join(root, "b1.zip"), "wb") as f:
        f.write(b"PK\x03\x04 cut short")
    rows = job.raw_events_from(spark, root, "archives").collect()
    assert sorted(r["id"] for r in rows) == ["1", "2"]
    assert {r["datehour"] for r in rows} == {"2021-01-23-10"}


def _delivered(spark, texts):
    return spark.createDataFrame(
        [(f"{HOUR}/a.json", n, line, ARRIVED) for n, line in enumerate(texts)],
        "file_path string, line_no int, line string, arrived_at timestamp_ntz",
    )


def test_objects_in_text_fields_are_null_on_their_own(spark):
    # Lines made up for the test.
    texts = [
        '{"id":{"a":1},"type":"pageview","user":{"id":"u","token":"{\\"id\\":{}}"}}',
        '[{"id":"1","type":[2],"user":{"id":{"b":2},"token":"t"}},{"id":"2","type":"{x}"}]',
        '{"id": 12.5, "domain" : ["a"], "user": null}',
    ]
    rows = json_lines.parse_event_lines(_delivered(spark, texts)).orderBy("line_no", "element").collect()
    assert [(r["id"], r["type"], r["domain"], r["user"] and tuple(r["user"])) for r in rows] == [
        (None, "pageview", None, ("u", None, '{"id":{}}')), ("1", None, None, (None, None, "t")),
        ("2", "{x}", None, None), ("12.5", None, None, None),
    ]


def test_field_inventory(spark):
    # Lines made up for the test.
    texts = ['{"id":"1","n":1.5,"user":{"id":7,"x":null}}', '[{"id":2},{"id":"3","user":[1]}]', "oops", "", '{"user":{}}', "[]", '[1]']
    rows = json_lines.field_inventory(_delivered(spark, texts)).collect()
    assert {(r["in_user"], r["field"], r["kind"], r["objects"], r["in_schema"]) for r in rows} == {
        (False, "id", "string", 2, True), (False, "id", "number", 1, True), (False, "n", "number", 1, False),
        (False, "user", "object", 2, True), (False, "user", "array", 1, True), (True, "id", "number", 1, True),
        (True, "x", "null", 1, False),
    }
    assert len(rows) == 7 and {r["first_datehour"] for r in rows} == {"2021-01-23-10"}
