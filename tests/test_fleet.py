"""Flight log, watchlist and fleet roster queries against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flightlake.operators import dimensions
from flightlake.plans import fleet
from tests.oracle import assert_same

CASES = [
    (fleet.load_flight_log, dimensions.FLIGHT_LOG_LOAD_SQL),
    (fleet.load_watchlist, dimensions.WATCHLIST_LOAD_SQL),
    (fleet.watchlist_violations, dimensions.WATCHLIST_VIOLATIONS_SQL),
    (fleet.flight_log_validate, dimensions.FLIGHT_LOG_VALIDATE_SQL),
    (fleet.flight_interval_merge, dimensions.FLIGHT_INTERVAL_MERGE_SQL),
    (fleet.flight_log_summary, dimensions.FLIGHT_LOG_SUMMARY_SQL),
    (fleet.watchlist_last_seen, dimensions.WATCHLIST_LAST_SEEN_SQL),
    (fleet.fleet_roster_latest, dimensions.FLEET_ROSTER_LATEST_SQL),
    (fleet.tail_number_enrich, fleet.TAIL_NUMBER_ENRICH_SQL),
    (fleet.icao_address_enrich, fleet.ICAO_ADDRESS_ENRICH_SQL),
    (fleet.fleet_code_mismatch, fleet.FLEET_CODE_MISMATCH_SQL),
    (fleet.fleet_activity, fleet.FLEET_ACTIVITY_SQL),
    (fleet.unlogged_activity, fleet.UNLOGGED_ACTIVITY_SQL),
    (fleet.flight_log_repair, fleet.FLIGHT_LOG_REPAIR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fleet_matches_sql(spark, request, folder, query, sql):
    warehouse = request.getfixturevalue(folder)
    assert_same(query(spark, warehouse), warehouse, sql)


def test_new_log_ids_are_contiguous(spark, sf01):
    new = fleet.load_flight_log(spark, sf01)
    ids = sorted(r.log_id for r in new.collect())
    assert len(ids) == len(set(ids))
    top = spark.read.parquet(f"{sf01}/flight_log.parquet").agg(F.max("log_id")).first()[0]
    added = [i for i in ids if i > top]
    assert added == list(range(top + 1, top + 1 + len(added)))
