"""Feed decoding and batch ingest: SQL oracles, golden cases and invariants."""

from __future__ import annotations

import datetime as dt

import pytest

from flightlake import schemas
from flightlake.plans import ingest, ingest_sql
from flightlake.sources.sinks import read_squitters_at
from tests.oracle import assert_same

CASES = [
    (ingest.feed_rejects, ingest_sql.FEED_REJECTS_SQL),
    (ingest.squitter_decode, ingest_sql.SQUITTER_DECODE_SQL),
    (ingest.ingest_counts, ingest_sql.INGEST_COUNTS_SQL),
    (ingest.feed_file_report, ingest_sql.FEED_FILE_REPORT_SQL),
    (ingest.feed_ingest_batch, ingest_sql.FEED_INGEST_BATCH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_sql(spark, request, folder, query, sql):
    warehouse = request.getfixturevalue(folder)
    assert_same(query(spark, warehouse), warehouse, sql)


GOOD = "MSG,3,1,7,A0A6D4,7,2023/12/31,17:06:29.165,2023/12/31,17:06:29.165,,1050,,,-0.84162,29.09458,,,,,,0\r"


def _variant(pos: int, value: str) -> str:
    fields = GOOD.rstrip("\r").split(",")
    fields[pos] = value
    return ",".join(fields) + "\r"


GOLDEN = [
    ("short", ",".join(GOOD.split(",")[:21]), "bad_arity"),
    ("long", GOOD.rstrip("\r") + ",\r", "bad_arity"),
    ("blank", "", "bad_arity"),
    ("quoted_callsign", _variant(10, '"A,B"'), "bad_arity"),
    ("empty_session", _variant(2, ""), "missing_required"),
    ("empty_time", _variant(7, ""), "missing_required"),
    ("fractional_altitude", _variant(11, "1.5"), "bad_value"),
    ("flight_id_overflow", _variant(5, "40000"), "bad_value"),
    ("impossible_date", _variant(6, "2024/02/30"), "bad_value"),
    ("letters_in_squawk", _variant(17, "77OO"), "bad_value"),
    ("lat_without_lon", _variant(15, ""), "lat_without_lon"),
    ("lon_without_lat", _variant(14, ""), None),
    ("sta_type", _variant(0, "STA"), None),
    ("empty_type", _variant(0, ""), None),
    ("cr_inside", _variant(4, "A0A\r6D4"), None),
    ("squawk_octal", _variant(17, "0400"), None),
    ("vertical_half_up", _variant(16, "64.5"), None),
    ("vertical_half_down", _variant(16, "-64.5"), None),
    ("empty_hex", _variant(4, ""), None),
]


def _feed(spark, lines):
    ts = dt.datetime(2024, 1, 1, 0, 0, 0)
    rows = [("golden.txt", i + 1, ts, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


def test_golden_values(spark):
    feed = _feed(spark, [line for name, line, reason in GOLDEN if reason is None])
    names = [name for name, _, reason in GOLDEN if reason is None]
    out = ingest.decoded_rows(feed).collect()
    by_name = {names[r.line_no - 1]: r for r in out}
    assert by_name["lon_without_lat"].lat is None and by_name["lon_without_lat"].lon is not None
    assert by_name["sta_type"].message_type == "MSG"
    assert by_name["empty_type"].message_type == "MSG"
    assert by_name["cr_inside"].hex_ident == "A0A6D4"
    assert by_name["squawk_octal"].squawk == 400
    assert by_name["vertical_half_up"].vertical_rate == 65
    assert by_name["vertical_half_down"].vertical_rate == -65
    assert by_name["empty_hex"].hex_ident == ""
    assert by_name["sta_type"].generated_time == "17:06:29.165000"


def test_empty_hex_has_no_tail(spark):
    feed = _feed(spark, [_variant(4, "")])
    row = ingest.stored_rows(feed).collect()[0]
    assert row.hex_ident == "" and row.n_num is None


def test_every_line_decoded_or_rejected(spark, sf01):
    from flightlake.sources import tables

    feed = tables.feed_lines(spark, sf01)
    counts = ingest.ingest_counts_of(feed).collect()[0]
    assert counts.lines_read == counts.rows_added + counts.rows_rejected
    assert ingest.stored_rows(feed).count() == counts.rows_added
    assert ingest.rejected_rows(feed).count() == counts.rows_rejected


def test_batch_ingest_appends_by_name(spark, sf001, scratch):
    from flightlake.sources import tables

    feed = tables.feed_lines(spark, sf001)
    report = ingest.run_batch_ingest(feed, f"{scratch}/sq", f"{scratch}/rej")
    assert report.lines_read == report.rows_added + report.rows_rejected
    again = ingest.run_batch_ingest(feed, f"{scratch}/sq", f"{scratch}/rej")
    assert again.rows_added == report.rows_added
    assert read_squitters_at(spark, f"{scratch}/sq").count() == 2 * report.rows_added
