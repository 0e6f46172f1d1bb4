"""Writes to stored tables neither lose nor hide rows."""

from __future__ import annotations

import os

import pytest

from flightlake.plans import fleet, ingest
from flightlake.sources import tables
from flightlake.sources.sinks import read_squitters_at

# Made-up receiver output for the test.
LINE = "MSG,3,1,7,A0A6D4,7,2023/12/31,{time},2023/12/31,17:06:29.1,,{altitude},,,39.84162,-98.09458,,,,,,0\r"


def test_clock_fractions_of_any_length_are_stored(spark):
    feed = spark.createDataFrame([(LINE.format(time="17:06:29.123456789", altitude=1050),)], "line string")
    assert [r.generated_time for r in ingest.stored_rows(feed).collect()] == ["17:06:29.123456"]


def test_batch_ingest_reports_what_it_wrote(spark, sf001, scratch):
    feed = tables.feed_lines(spark, sf001)
    for runs in (1, 2):
        report = ingest.run_batch_ingest(feed, f"{scratch}/squitters", f"{scratch}/rejects")
        assert report.lines_read == feed.count()
        assert read_squitters_at(spark, f"{scratch}/squitters").count() == runs * report.rows_added
        assert spark.read.parquet(f"{scratch}/rejects").count() == runs * report.rows_rejected


def test_batch_ingest_does_not_shuffle(spark, sf001):
    rows = ingest.stored_rows(tables.feed_lines(spark, sf001))
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_loads_never_overwrite_a_stored_table(spark, sf001, scratch):
    warehouse = os.path.join(scratch, "warehouse")
    for name in ("flight_log", "flight_requests"):
        tables.read_table(spark, sf001, name).write.parquet(tables.table_path(warehouse, name))
    before = tables.flight_log(spark, warehouse).count()
    with pytest.raises(Exception, match="(?i)exists"):
        fleet.load_flight_log(spark, warehouse, target=tables.table_path(warehouse, "flight_log"))
    assert tables.flight_log(spark, warehouse).count() == before


def test_a_flight_across_midnight_matches_each_message_once(spark):
    import datetime as dt

    from flightlake.operators.dimensions import flight_log_summary

    at = lambda day, hour: dt.datetime(2026, 6, day, hour)
    squitters = spark.createDataFrame(
        [("N1", at(d, h), 100, 1.0) for d, h in ((1, 22), (1, 23), (2, 0), (2, 1), (2, 2), (3, 1))],
        "n_num string, parsed_time timestamp_ntz, altitude int, distance_nm double",
    )
    log = spark.createDataFrame(
        [(1, "N1", at(1, 22), at(2, 2)), (2, "N1", at(2, 0), dt.datetime(9000, 1, 1)), (3, "N1", at(3, 0), None)],
        "log_id long, n_num_log string, start_time timestamp_ntz, end_time timestamp_ntz",
    )
    found = {r.log_id: r.messages for r in flight_log_summary(squitters, log).collect()}
    assert found == {1: 3, 2: 3, 3: 0}
