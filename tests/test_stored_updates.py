"""Updates of catalog tables: applied once, never half, and nothing else touched."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

import pytest

from flightlake.operators import dimensions
from flightlake.plans import catalog, stored_updates
from flightlake.sources import tables


def _rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture()
def database(spark, sf001, scratch):
    name = f"updates_{uuid.uuid4().hex}"
    for table in ("flight_log", "plane_tracker"):
        tables.read_table(spark, sf001, table).write.parquet(tables.table_path(scratch, table))
    catalog.publish(spark, scratch, name)
    return name


def test_requests_are_applied_once(spark, sf001, scratch, database):
    log, tracker = tables.flight_log(spark, sf001), tables.plane_tracker(spark, sf001)
    requests = tables.flight_requests(spark, sf001), tables.tracker_requests(spark, sf001)
    want = _rows(dimensions.flight_log_load(log, requests[0])), _rows(dimensions.watchlist_load(tracker, requests[1]))
    outcomes = []
    for _ in range(2):
        outcomes.append(_rows(stored_updates.update_log_and_watchlist(spark, database, *requests, f"{scratch}/versions")))
        assert (_rows(spark.table(f"{database}.flight_log")), _rows(spark.table(f"{database}.plane_tracker"))) == want
    assert outcomes[0] == outcomes[1] and outcomes[0].total() == sum(r.count() for r in requests)


def test_a_failed_update_leaves_the_old_table_and_the_next_run_completes_it(spark, sf001, scratch, database):
    requests, table = tables.flight_requests(spark, sf001), f"{database}.flight_log"
    before = _rows(spark.table(table))

    def broken(log, pending):
        rows, outcomes = stored_updates._new_flights(log, pending)
        return rows, outcomes.selectExpr("request_id", "raise_error('disk full') AS outcome", "log_id")

    with pytest.raises(Exception, match="disk full"):
        stored_updates.apply_requests(spark, table, requests, broken, f"{scratch}/versions")
    assert _rows(spark.table(table)) == before
    stored_updates.apply_requests(spark, table, requests, stored_updates._new_flights, f"{scratch}/versions")
    assert spark.table(table).count() == before.total() + requests.count()


def test_expired_days_go_and_the_others_stay(spark, scratch):
    name = f"retention_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name}")
    columns = "hex_ident STRING, parsed_time TIMESTAMP_NTZ, ingest_date DATE"
    days = [dt.datetime(2026, 6, day, 5) for day in (1, 16, 16, 17, 30)]
    rows = spark.createDataFrame([("A1", day, day.date()) for day in days], columns)
    rows.write.partitionBy("ingest_date").parquet(f"{scratch}/squitters")
    spark.sql(f"CREATE TABLE {name}.s ({columns}) USING parquet PARTITIONED BY (ingest_date) LOCATION '{scratch}/squitters'")
    spark.sql(f"MSCK REPAIR TABLE {name}.s")
    gone = stored_updates.drop_expired_days(spark, f"{name}.s", dt.date(2026, 7, 1))
    assert sorted(map(tuple, gone.collect())) == [
        (days[0].date(), 1, days[0], days[0]), (days[1].date(), 2, days[1], days[1])
    ]
    assert _rows(spark.table(f"{name}.s")) == _rows(rows.where("ingest_date >= '2026-06-17'"))
    assert stored_updates.drop_expired_days(spark, f"{name}.s", dt.date(2026, 7, 1)).isEmpty()
