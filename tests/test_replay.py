"""Closed-form replays against the literal sequence of rebuilds and upserts."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import mean

import pandas as pd
import pytest
from pyspark.sql import functions as F

from epipanel.catalog import MEASURE_INPUTS, MEASURE_OUTPUTS, POLICY_MEASURES
from epipanel.operators.ordered import forward_fill, latest_per_key
from epipanel.plans import replay
from epipanel.plans.cases import build_country_day_cases
from epipanel.plans.illness import build_illness_rows
from epipanel.plans.jobs import ILI_TABLE_COLUMNS
from epipanel.plans.panel import build_country_day_panel, country_day_panel
from epipanel.plans.policy import build_country_day_policy
from epipanel.plans.population import build_country_population_last
from epipanel.plans.replay import country_day_known_replay, country_day_refresh_replay, country_day_replay_drift, weekly_refresh_replay
from epipanel.plans.reports import current_lines
from epipanel.sinks.keyed import upsert_by_key
from epipanel.sources.feeds import usable_records
from epipanel.sources.tables import read_table


def as_set(df, cols):
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_weekly_replay_equals_run_by_run(spark, medium_dir):
    first, last = dt.date(2020, 6, 8), dt.date(2023, 3, 27)
    rows = build_illness_rows(usable_records(read_table(spark, medium_dir, "feed_payloads")), keep_order=True)
    local = rows.toPandas()
    table = {}
    day = first
    while day <= last:
        seen = local[(local["fetched_at"] < dt.datetime.combine(day, dt.time())) &
                     (local["timestamp"] >= str(day - dt.timedelta(weeks=100))) & (local["timestamp"] <= str(day))]
        if len(seen):
            best = seen.sort_values(["issue", "fetched_at", "payload_id"], ascending=False).drop_duplicates("id_")
            for rec in best.to_dict("records"):
                table[rec["id_"]] = tuple(str(rec[c]) if rec[c] == rec[c] else "None" for c in ILI_TABLE_COLUMNS)
        day += dt.timedelta(weeks=1)
    got = weekly_refresh_replay(spark, medium_dir)
    assert sorted(table.values()) == as_set(got, ILI_TABLE_COLUMNS)


def test_daily_replay_equals_run_by_run(spark, small_dir):
    first, last = "2021-03-01", "2021-03-08"
    table = None
    day = dt.date.fromisoformat(first)
    while day <= dt.date.fromisoformat(last):
        built = country_day_panel(spark, small_dir, str(day - dt.timedelta(days=30)), str(day))
        table = built if table is None else upsert_by_key(table, built)
        day += dt.timedelta(days=1)
    got = country_day_refresh_replay(spark, small_dir, first_run=first, last_run=last)
    cols = got.columns
    assert as_set(got, cols) == as_set(table, cols)


def test_known_replay_equals_run_by_run(spark, medium_dir):
    days = [dt.date(2021, 3, 1) + dt.timedelta(days=i) for i in range(3)]
    reports, downloads, population, lookup = (
        read_table(spark, medium_dir, name) for name in ("case_reports", "policy_downloads", "country_population", "country_lookup"))
    want = {}
    for day in days:
        midnight = dt.datetime.combine(day, dt.time())
        window = str(day - dt.timedelta(days=30)), str(day)
        policy = latest_per_key(downloads.where(F.col("downloaded_at") < midnight), ["line_no"], [F.col("downloaded_at").desc()])
        built = build_country_day_panel(
            build_country_day_cases(current_lines(reports.where(F.col("landed_at") < midnight), *window), lookup),
            build_country_day_policy(policy, lookup, *window), build_country_population_last(population, lookup))
        want |= {r["id_"]: r.asDict() for r in built.drop("location").collect()}
    got = {r["id_"]: r.asDict() for r in country_day_known_replay(spark, medium_dir, str(days[0]), str(days[-1])).drop("location").collect()}
    assert got.keys() == want.keys() and got
    for one, row in want.items():
        assert got[one] == {k: pytest.approx(v) if isinstance(v, float) else v for k, v in row.items()}


def write_odd_downloads(folder, days):
    """Made-up tables whose lines arrive late, land twice, and lose their date or change their country on the way."""
    pick = random.Random(3)
    policy, cases = [], []
    for i, day in enumerate(d for _ in "ABC" for d in days):
        for copy in range(pick.choice([1, 1, 2, 3])):
            arrival = dt.datetime.combine(day, dt.time(2)) + dt.timedelta(days=pick.randrange(3) + 2 * copy)
            moved = day if pick.random() < 0.9 else pick.choice([None, days[0], days[-1]])
            code = "ABC"[i // len(days)] if pick.random() < 0.9 else pick.choice("ABX")
            values = [pick.choice([None, float(pick.randrange(5)), float(pick.randrange(5))]) for _ in MEASURE_INPUTS]
            policy += [(i, arrival, code, moved and int(f"{moved:%Y%m%d}"), *values)] * pick.choice([1, 2])
    for i, (name, day) in enumerate((n, d) for n in "abc" for d in days):
        landed = dt.datetime.combine(day, dt.time(5))
        cases.append((f"{day:%m-%d-%Y}.csv", i, landed, name, 1.0 + i, 1.0, 1.0, 1.0, 1.0, 1.0))
        if i % 5 == 0:
            cases.append((f"{day:%m-%d-%Y}.csv", i, landed + dt.timedelta(days=2), "elsewhere", 9.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    tables = {
        "policy_downloads": (policy, ["line_no", "downloaded_at", "country_code", "date", *MEASURE_INPUTS]),
        "case_reports": (cases, ["file_name", "line_no", "landed_at", "country_region", "confirmed", "active", "deaths", "recovered", "lat", "long_"]),
        "country_lookup": ([("a", "A"), ("b", "B"), ("c", "C")], ["name", "code"]),
        "country_population": ([(1, "A", 10), (2, "B", 20), (3, "C", 30)], ["line_no", "country_code", "value"])}
    for name, (rows, columns) in tables.items():
        frame = pd.DataFrame(rows, columns=columns)
        if name == "policy_downloads":
            frame = frame.astype({"date": "Int64", **dict.fromkeys(MEASURE_INPUTS, "Float32")})
        frame.astype({c: "datetime64[us]" for c in columns if c.endswith("_at")}).to_parquet(f"{folder}/{name}.parquet")
    return policy, cases


def test_known_replay_of_odd_copies_equals_run_by_run(spark, tmp_path):
    days = [dt.date(2021, 3, 1) + dt.timedelta(days=i) for i in range(12)]
    policy, cases = write_odd_downloads(tmp_path, days)
    want, measures = {}, [MEASURE_INPUTS.index(src) for src, _ in POLICY_MEASURES]
    for run in days[2:]:
        known = {}
        for line, arrival, code, day, *values in sorted(policy, key=lambda row: row[1]):
            if arrival.date() < run:
                known[line] = code, day and dt.datetime.strptime(str(day), "%Y%m%d").date(), values
        groups, last = {}, [None] * len(MEASURE_INPUTS)
        for _, (code, day, values) in sorted(known.items()):
            if day is None or run - dt.timedelta(days=3) <= day <= run:  # a line without a date is in every window
                last = [old if new is None else new for old, new in zip(last, values)]
                groups.setdefault((code, day), []).append(last)
        landed = {}
        for file, line, arrival, name, confirmed, *_ in cases:
            if arrival.date() < run:
                landed[file, line] = name.upper(), dt.datetime.strptime(file[:10], "%m-%d-%Y").date(), confirmed
        for code, day, confirmed in landed.values():
            lines = groups.get((code, day))
            if lines and all(any(row[m] is not None for row in lines) for m in measures):
                want[f"{code}{day}"] = [confirmed, *[mean(row[m] for row in lines if row[m] is not None) for m in measures]]
    for width in (4, 1 << 17):
        got = country_day_known_replay(spark, str(tmp_path), str(days[2]), str(days[-1]), lookback_days=3, bucket_width=width)
        rows = {f"{r['country_code']}{r['timestamp'][:10]}": [r["confirmed"], *[r[dst] for _, dst in POLICY_MEASURES]] for r in got.collect()}
        assert rows.keys() == want.keys() and len(rows) > 12
        assert all(rows[one] == pytest.approx(want[one]) for one in want)


def test_known_replay_does_not_fill_every_line_in_every_run(spark, medium_dir, monkeypatch):
    filled = []

    def counted(lines, *args, **kwargs):
        filled.append(lines.count())
        return forward_fill(lines, *args, **kwargs)

    monkeypatch.setattr(replay, "forward_fill", counted)
    country_day_known_replay(spark, medium_dir)
    assert sum(filled) < 3 * read_table(spark, medium_dir, "policy_downloads").count()


def test_replay_drift_holds_the_values_that_differ(spark, small_dir):
    sides = [{r["id_"]: r for r in df.collect()}
             for df in (country_day_refresh_replay(spark, small_dir), country_day_panel(spark, small_dir))]
    want = {}
    for one in sides[0].keys() | sides[1].keys():
        for measure in MEASURE_OUTPUTS:
            a, b = (side[one][measure] if one in side else None for side in sides)
            if a is None or b is None or not math.isclose(a, b, rel_tol=1e-12):
                want[one, measure] = (a, b)
    got = {(r["id_"], r["measure"]): (r["replay_value"], r["rebuild_value"])
           for r in country_day_replay_drift(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key]) for key in want if None not in want[key])
