"""Document export round trip, repeated index writes and named feed runs."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from epipanel.catalog import PANEL_COLUMNS
from epipanel.plans import jobs, panel, publish
from epipanel.session import new_run_dir
from epipanel.sinks.keyed import read_keyed_table


def test_panel_documents_parse_back_to_panel_rows(spark, small_dir):
    out = new_run_dir(spark, "export-test")
    docs = publish.panel_document_export(spark, small_dir, out_dir=out)
    publish.panel_document_export(spark, small_dir, out_dir=out)
    rows = {r["id_"]: r.asDict() for r in panel.country_day_panel(spark, small_dir).collect()}
    got = docs.collect()
    assert len(got) == len(rows)
    for doc in got:
        source = json.loads(doc["_source"])
        assert list(source) == list(PANEL_COLUMNS)
        want = rows[doc["_id"]]
        for k, v in source.items():
            if isinstance(v, float):
                assert abs(v - want[k]) <= 1e-6 * max(1.0, abs(want[k]))
            else:
                assert v == want[k]
    # Written twice: the index still holds one document per id.
    index = read_keyed_table(spark, f"{out}/index")
    assert index.count() == len(rows) == index.select("_id").distinct().count()
    assert any(name.startswith("part-") for name in os.listdir(f"{out}/bulk"))


def test_named_run_uses_the_default_lookback(spark, medium_dir):
    as_of = dt.date(2021, 12, 31)
    named = jobs.run_named_feed(spark, "ili_region_week", medium_dir, as_of=as_of)
    start = str(as_of - dt.timedelta(weeks=100))
    explicit = jobs.ili_region_week_job(spark, medium_dir, start, str(as_of))
    key = ["id_", "wili", "epiweek"]
    assert sorted(map(tuple, named.select(*key).collect()), key=str) == \
        sorted(map(tuple, explicit.select(*key).collect()), key=str)
    lo, hi = named.select(F.min("epiweek"), F.max("epiweek")).first()
    assert lo >= 201952 and hi <= 202152


def test_named_run_rejects_unknown_feeds(spark, small_dir):
    import pytest

    with pytest.raises(ValueError):
        jobs.run_named_feed(spark, "no_such_feed", small_dir)


def test_jobs_reject_bad_windows_before_reading(spark):
    import pytest

    missing = "/nonexistent/tables"
    for start, stop in [("2021-02-01", "2021-01-01"), ("2021-1-3", "2021-01-04"), (None, "2021-01-04"),
                        ("2021-02-30", "2021-03-01")]:
        with pytest.raises(ValueError):
            jobs.country_day_panel_job(spark, missing, start, stop)
        with pytest.raises(ValueError):
            jobs.ili_region_week_job(spark, missing, start, stop)


def test_refresh_window_keeps_older_rows_and_is_idempotent(spark, medium_dir):
    target = f"{new_run_dir(spark, 'refresh-test')}/table"

    def build(start, stop):
        return jobs.with_period(panel.country_day_panel(spark, medium_dir, start, stop), jobs.MONTH)

    assert jobs.refresh_window(build, target, dt.date(2021, 3, 31), days=30, partition_by=[jobs.MONTH])
    first = {r["id_"] for r in read_keyed_table(spark, target, [jobs.MONTH]).collect()}
    assert jobs.refresh_window(build, target, dt.date(2021, 4, 30), days=30, partition_by=[jobs.MONTH])
    second = read_keyed_table(spark, target, [jobs.MONTH]).select(*PANEL_COLUMNS)
    ids = {r["id_"] for r in second.collect()}
    assert first <= ids
    assert all("2021-03-01" <= i[3:13] <= "2021-04-30" for i in ids)
    before = sorted(map(str, second.collect()))
    jobs.refresh_window(build, target, dt.date(2021, 4, 30), days=30, partition_by=[jobs.MONTH])
    assert sorted(map(str, read_keyed_table(spark, target, [jobs.MONTH]).select(*PANEL_COLUMNS).collect())) == before
