"""Each query agrees with its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from epipanel.plans import cases, illness, reports

from .compare import duckdb_over


def test_area_estimates_within_bound(spark, medium_dir):
    con = duckdb_over(medium_dir)
    exact = con.execute("WITH " + reports.CURRENT_LINES_CTE + """
        SELECT k.code AS country_code, c.report_date,
               count(DISTINCT (province_state, admin2)) AS exact
        FROM current_lines c JOIN country_lookup k ON c.country_region = k.name GROUP BY 1, 2""").df()
    want = {(r.country_code, r.report_date.date()): r.exact for r in exact.itertuples()}
    for method in ("exact", "sketch"):
        got = cases.approx_areas_per_country_day(spark, medium_dir, method=method).collect()
        assert len(got) == len(want)
        for r in got:
            truth = want[(r["country_code"], r["report_date"])]
            assert abs(r["areas_estimate"] - truth) <= max(1, 0.05 * truth)


def _rank_ok(values, v, q):
    """Some rank of ``v`` among ``values`` lies within max(1, 1%) of ``q * n``."""
    n = len(values)
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    slack = max(1.0, 0.01 * n)
    return upto > 0 and (below + 1 - slack) <= q * n <= (upto + slack)


def test_landing_delay_quantiles_within_rank_bound(spark, medium_dir):
    con = duckdb_over(medium_dir)
    delays = con.execute("""
        WITH arrivals AS (SELECT file_name, line_no, min(landed_at) AS arrival FROM case_reports GROUP BY 1, 2),
        names AS (""" + "WITH " + reports.CURRENT_LINES_CTE + """ SELECT file_name, line_no, country_region
                  FROM current_lines)
        SELECT k.code, epoch_us(a.arrival - strptime(left(a.file_name, 10), '%m-%d-%Y')) / 3600000000.0 AS d
        FROM arrivals a JOIN names USING (file_name, line_no) JOIN country_lookup k ON names.country_region = k.name
    """).df()
    per_code = delays.groupby("code")["d"].apply(list).to_dict()
    got = cases.approx_landing_delay_quantiles(spark, medium_dir).collect()
    assert len(got) == len(per_code)
    for r in got:
        values = per_code[r["country_code"]]
        assert r["lines"] == len(values)
        assert _rank_ok(values, r["p50_delay_hours"], 0.5)
        assert _rank_ok(values, r["p95_delay_hours"], 0.95)


def test_weekly_median_within_rank_bound(spark, medium_dir):
    rows = illness.latest_illness(illness.usable_records(
        illness.read_table(spark, medium_dir, "feed_payloads")), states_only=True).select("epiweek", "wili").collect()
    per_week = {}
    for r in rows:
        if r["wili"] is not None:
            per_week.setdefault(r["epiweek"], []).append(r["wili"])
    got = illness.approx_weekly_ili_median(spark, medium_dir).collect()
    assert len(got) == len(per_week)
    for r in got:
        assert r["states"] == len(per_week[r["epiweek"]])
        assert _rank_ok(per_week[r["epiweek"]], r["median_wili"], 0.5)
