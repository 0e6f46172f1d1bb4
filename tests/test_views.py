"""The published views equal the functions, and sorted views keep their order."""

from __future__ import annotations

import uuid

import pytest
from tests.oracle import normalise

from flightlake.plans import catalog, reports


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_published_views_equal_the_functions(spark, request, folder):
    warehouse = request.getfixturevalue(folder)
    database = f"views_{uuid.uuid4().hex}"
    catalog.publish(spark, warehouse, database)
    for name in catalog.VIEW_SQL:
        published, function = spark.table(f"{database}.{name}"), getattr(reports, name)(spark, warehouse)
        assert published.columns == function.columns
        assert normalise(published.collect()) == normalise(function.collect()), name


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sorted_views_come_in_order(spark, request, folder):
    warehouse = request.getfixturevalue(folder)
    times = {name: [r.parsed_time for r in getattr(reports, name)(spark, warehouse).collect()] for name in ("log_view", "tracked_planes")}
    assert len(set(times["log_view"])) > 1 and times["log_view"] == sorted(times["log_view"])
    assert len(set(times["tracked_planes"])) > 1 and times["tracked_planes"] == sorted(times["tracked_planes"], reverse=True)
    counts = [r["count"] for r in reports.most_seen(spark, warehouse).collect()]
    assert len(set(counts)) > 1 and counts == sorted(counts, reverse=True)


def test_the_log_view_reads_days_instead_of_all_arrival_times(spark, sf001):
    plan = reports.log_view(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "min(ingest_date" in plan and "min(parsed_time" not in plan
