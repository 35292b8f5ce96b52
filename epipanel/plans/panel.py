"""The country-day panel: case totals, mean policy measures and population.

One row per country code and day present in all three inputs, complete rows
only, shaped as a document with a deterministic id (code followed by the
day's ``YYYY-MM-DDT00:00:00`` text).  Cases and policy are both aggregated
per (code, day) before they meet, and are joined on exactly those keys, so
the join reuses the aggregation's partitioning instead of shuffling again;
the population dimension (one row per code) is small enough for the
planner to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import CASE_COUNTS, MEASURE_OUTPUTS, PANEL_COLUMNS, PERIOD_START, PERIOD_STOP
from ..functions.calendar import iso_text, week_monday
from ..functions.numeric import per_capita
from ..functions.text import geo_point_text, record_id
from ..operators.cleaning import drop_incomplete
from ..operators.combine import natural_outer_join
from ..operators.ordered import DEFAULT_BUCKET_WIDTH
from ..sources.tables import read_table
from .cases import COUNTRY_DAY_CASES_SQL, build_country_day_cases, country_day_cases_sql
from .policy import COUNTRY_DAY_POLICY_SQL, build_country_day_policy, country_day_policy_sql
from .population import COUNTRY_POPULATION_LAST_SQL, build_country_population_last
from .reports import current_lines


def build_country_day_panel(cases: DataFrame, policy: DataFrame, population: DataFrame) -> DataFrame:
    """Complete-case join of the three inputs, shaped as panel documents."""
    c = cases.select("country_code", F.col("report_date").alias("date"), *CASE_COUNTS, "latitude", "longitude")
    joined = (c.join(policy, ["country_code", "date"], "inner")
              .join(population.select("country_code", "population"), "country_code", "inner"))
    complete = drop_incomplete(joined, [*CASE_COUNTS, *MEASURE_OUTPUTS, "population"])
    ts = iso_text("date", with_time=True)
    shaped = complete.select(
        record_id("country_code", ts).alias("id_"),
        *CASE_COUNTS,
        "country_code",
        ts.alias("timestamp"),
        geo_point_text("latitude", "longitude").alias("location"),
        *MEASURE_OUTPUTS,
        "population",
    )
    return shaped.select(*PANEL_COLUMNS)


def panel_inputs(spark: SparkSession, tables_dir: str, start: str, stop: str,
                 bucket_width: int = DEFAULT_BUCKET_WIDTH) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three panel inputs for a window: cases, policy means and population."""
    reports = read_table(spark, tables_dir, "case_reports")
    policy = read_table(spark, tables_dir, "policy_records")
    pop = read_table(spark, tables_dir, "country_population")
    lookup = read_table(spark, tables_dir, "country_lookup")
    return (
        build_country_day_cases(current_lines(reports, start, stop), lookup),
        build_country_day_policy(policy, lookup, start, stop, bucket_width),
        build_country_population_last(pop, lookup),
    )


def country_day_panel(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                      stop: str = PERIOD_STOP, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The country-day panel for a window of report dates."""
    return build_country_day_panel(*panel_inputs(spark, tables_dir, start, stop, bucket_width))


def country_week_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly roll-up: end-of-week cumulative counts, mean stringency, population."""
    panel = country_day_panel(spark, tables_dir)
    rows = panel.select("country_code", F.to_date(F.substring("timestamp", 1, 10)).alias("day"),
                        "confirmed", "deaths", "stringency", "population")
    return rows.groupBy("country_code", week_monday("day").alias("week_monday")).agg(
        F.count(F.lit(1)).alias("days"),
        F.max_by("confirmed", "day").alias("confirmed_end"),
        F.max_by("deaths", "day").alias("deaths_end"),
        F.avg("stringency").alias("mean_stringency"),
        F.max("population").alias("population"),
    )


def stringency_growth_lag(spark: SparkSession, tables_dir: str, last_lag: int = 8) -> DataFrame:
    """Per country, the correlation of weekly stringency with case growth 0 to ``last_lag`` weeks later.

    Growth compares a week's last count with that of the calendar week before.
    Null with fewer than two pairs, or where either side hardly varies.
    """
    weeks = country_week_panel(spark, tables_dir).withColumn("week", F.unix_date("week_monday") / 7)
    calendar = Window.partitionBy("country_code").orderBy("week")
    before = F.max("confirmed_end").over(calendar.rangeBetween(-1, -1))
    grown = weeks.withColumn("growth", F.when(before != 0, F.col("confirmed_end") / before - 1))
    later = [F.struct(F.lit(k).alias("lag_weeks"), F.max("growth").over(calendar.rangeBetween(k, k)).alias("growth"))
             for k in range(last_lag + 1)]
    pairs = (grown.select("country_code", "mean_stringency", F.array(*later).alias("later"))
             .select("country_code", "mean_stringency", F.inline("later")).where("mean_stringency is not null and growth is not null"))

    def varies(col: str):
        low, high = F.min(col), F.max(col)
        return high - low > 1e-6 * F.greatest(F.abs(low), F.abs(high))

    spread = F.stddev_pop("mean_stringency") * F.stddev_pop("growth")
    correlation = F.try_divide(F.covar_pop("mean_stringency", "growth"), spread)
    return pairs.groupBy("country_code", "lag_weeks").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.when(varies("mean_stringency") & varies("growth"),
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"))


def panel_completeness(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                       stop: str = PERIOD_STOP) -> DataFrame:
    """Per lookup code: days with cases, with policy, whether population exists, panel days."""
    cases, policy, pop = panel_inputs(spark, tables_dir, start, stop)
    panel = build_country_day_panel(cases, policy, pop)
    codes = read_table(spark, tables_dir, "country_lookup").select(F.col("code").alias("country_code")).distinct()
    case_days = cases.groupBy("country_code").agg(F.count(F.lit(1)).alias("case_days"))
    policy_days = policy.groupBy("country_code").agg(F.count(F.lit(1)).alias("policy_days"))
    panel_days = panel.groupBy("country_code").agg(F.count(F.lit(1)).alias("panel_days"))
    has_pop = pop.select("country_code", F.lit(True).alias("has_population"))
    out = (codes.join(case_days, "country_code", "left").join(policy_days, "country_code", "left")
           .join(has_pop, "country_code", "left").join(panel_days, "country_code", "left"))
    return out.select(
        "country_code",
        F.coalesce("case_days", F.lit(0)).cast("long").alias("case_days"),
        F.coalesce("policy_days", F.lit(0)).cast("long").alias("policy_days"),
        F.coalesce("has_population", F.lit(False)).alias("has_population"),
        F.coalesce("panel_days", F.lit(0)).cast("long").alias("panel_days"),
    )


def panel_dropped_days(spark: SparkSession, tables_dir: str, start: str = PERIOD_START, stop: str = PERIOD_STOP) -> DataFrame:
    """Country-days that have cases or policy measures but are missing from the panel, with what each one lacks."""
    cases, policy, population = panel_inputs(spark, tables_dir, start, stop)
    nulls = sum((F.col(m).isNull().cast("int") for m in MEASURE_OUTPUTS), F.lit(0))
    case_days = cases.select("country_code", F.col("report_date").alias("date"), F.lit(True).alias("has_cases"))
    days = natural_outer_join(case_days, policy.select("country_code", "date", nulls.alias("null_measures")))
    known = population.where("population is not null").select("country_code", F.lit(True).alias("has_population"))
    told = days.join(known, "country_code", "left").select(
        "country_code", "date", F.coalesce("has_cases", F.lit(False)).alias("has_cases"),
        F.col("null_measures").isNotNull().alias("has_policy"), F.coalesce("has_population", F.lit(False)).alias("has_population"), "null_measures")
    return told.where("not (has_cases and has_policy and has_population) or null_measures > 0")


def cases_per_100k(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                   stop: str = PERIOD_STOP) -> DataFrame:
    """Confirmed cases and deaths per 100,000 people per code and day."""
    reports = read_table(spark, tables_dir, "case_reports")
    pop = read_table(spark, tables_dir, "country_population")
    lookup = read_table(spark, tables_dir, "country_lookup")
    cases = build_country_day_cases(current_lines(reports, start, stop), lookup)
    population = build_country_population_last(pop, lookup)
    joined = cases.join(population, "country_code", "inner")
    return joined.select(
        "country_code", "report_date", "population",
        per_capita("confirmed", "population").alias("confirmed_per_100k"),
        per_capita("deaths", "population").alias("deaths_per_100k"),
    )


# Reference SQL (DuckDB) for the results above, over tables registered as
# views under their own names.  Used by the tests as an independent check.

def _point_sql(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'nan')"


def country_day_panel_sql(start: str = PERIOD_START, stop: str = PERIOD_STOP) -> str:
    """Reference SQL of ``country_day_panel`` for a window of days."""
    return (
        "WITH cases AS (" + country_day_cases_sql(start, stop) + "), policy AS ("
        + country_day_policy_sql(start, stop) + "), population AS (" + COUNTRY_POPULATION_LAST_SQL + """)
SELECT c.country_code || strftime(c.report_date, '%Y-%m-%dT%H:%M:%S') AS id_,
       c.active, c.deaths, c.confirmed, c.recovered, c.country_code,
       strftime(c.report_date, '%Y-%m-%dT%H:%M:%S') AS timestamp,
       """ + _point_sql("c.latitude") + " || ',' || " + _point_sql("c.longitude") + """ AS location,
       """ + ", ".join(f"p.{m}" for m in MEASURE_OUTPUTS) + """,
       n.population
FROM cases c
JOIN policy p ON p.country_code = c.country_code AND p.date = c.report_date
JOIN population n ON n.country_code = c.country_code
WHERE """ + " AND ".join(f"p.{m} IS NOT NULL" for m in MEASURE_OUTPUTS) + """
""")


COUNTRY_DAY_PANEL_SQL = country_day_panel_sql()

COUNTRY_WEEK_PANEL_SQL = "WITH panel AS (" + COUNTRY_DAY_PANEL_SQL + """)
, rows AS (SELECT *, CAST(left(timestamp, 10) AS DATE) AS day FROM panel)
SELECT country_code, date_trunc('week', day)::DATE AS week_monday, count(*) AS days,
       arg_max(confirmed, day) AS confirmed_end, arg_max(deaths, day) AS deaths_end,
       avg(stringency) AS mean_stringency, max(population) AS population
FROM rows GROUP BY 1, 2
"""

PANEL_COMPLETENESS_SQL = (
    "WITH cases AS (" + COUNTRY_DAY_CASES_SQL + "), policy AS (" + COUNTRY_DAY_POLICY_SQL
    + "), population AS (" + COUNTRY_POPULATION_LAST_SQL + "), panel AS (" + COUNTRY_DAY_PANEL_SQL + """)
SELECT k.code AS country_code,
       (SELECT count(*) FROM cases c WHERE c.country_code = k.code) AS case_days,
       (SELECT count(*) FROM policy p WHERE p.country_code = k.code) AS policy_days,
       EXISTS (SELECT 1 FROM population n WHERE n.country_code = k.code) AS has_population,
       (SELECT count(*) FROM panel x WHERE x.country_code = k.code) AS panel_days
FROM (SELECT DISTINCT code FROM country_lookup) k
""")

CASES_PER_100K_SQL = (
    "WITH cases AS (" + COUNTRY_DAY_CASES_SQL + "), population AS (" + COUNTRY_POPULATION_LAST_SQL + """)
SELECT c.country_code, c.report_date, n.population,
       CASE WHEN n.population = 0 THEN NULL ELSE c.confirmed / n.population * 100000 END AS confirmed_per_100k,
       CASE WHEN n.population = 0 THEN NULL ELSE c.deaths / n.population * 100000 END AS deaths_per_100k
FROM cases c JOIN population n USING (country_code)
""")

STRINGENCY_GROWTH_LAG_SQL = "WITH weeks AS (" + COUNTRY_WEEK_PANEL_SQL + """),
grown AS (
    SELECT w.country_code, w.week_monday, w.confirmed_end / nullif(p.confirmed_end, 0) - 1 AS growth
    FROM weeks w JOIN weeks p ON p.country_code = w.country_code AND p.week_monday + 7 = w.week_monday),
pairs AS (
    SELECT w.country_code, k::INT AS lag_weeks, w.mean_stringency AS s, g.growth AS g
    FROM weeks w CROSS JOIN range(9) lags(k)
    JOIN grown g ON g.country_code = w.country_code AND g.week_monday = w.week_monday + 7 * k::INT
    WHERE w.mean_stringency IS NOT NULL AND g.growth IS NOT NULL)
SELECT country_code, lag_weeks, count(*) AS pairs,
       CASE WHEN max(s) - min(s) > 1e-6 * greatest(abs(min(s)), abs(max(s)))
             AND max(g) - min(g) > 1e-6 * greatest(abs(min(g)), abs(max(g))) THEN corr(s, g) END AS correlation
FROM pairs GROUP BY ALL
"""

PANEL_DROPPED_DAYS_SQL = (
    "WITH cases AS (" + COUNTRY_DAY_CASES_SQL + "), policy AS (" + COUNTRY_DAY_POLICY_SQL
    + "), population AS (" + COUNTRY_POPULATION_LAST_SQL + "), panel AS (" + COUNTRY_DAY_PANEL_SQL + """),
days AS (SELECT country_code, report_date AS date FROM cases UNION SELECT country_code, date FROM policy)
SELECT d.country_code, d.date, c.country_code IS NOT NULL AS has_cases, p.country_code IS NOT NULL AS has_policy,
       d.country_code IN (SELECT country_code FROM population) AS has_population,
       CASE WHEN p.country_code IS NOT NULL THEN """ + " + ".join(f"(p.{m} IS NULL)::INT" for m in MEASURE_OUTPUTS) + """ END AS null_measures
FROM days d LEFT JOIN cases c ON c.country_code = d.country_code AND c.report_date = d.date
LEFT JOIN policy p ON p.country_code = d.country_code AND p.date = d.date
WHERE d.country_code || strftime(d.date, '%Y-%m-%dT%H:%M:%S') NOT IN (SELECT id_ FROM panel)
""")
