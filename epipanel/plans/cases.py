"""Country-day case totals and the series derived from them.

Report lines name their country as free text.  An exact lookup maps names
to codes (several names may share a code, and those places are pooled);
unmapped lines are dropped.  Totals are summed per code and report date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import CASE_COUNTS, DAILY_LOOKBACK_DAYS, PERIOD_START, PERIOD_STOP
from ..functions.numeric import nan_to_null, safe_ratio
from ..functions.text import stripped
from ..operators.aggregate import aggregate_by_spec, mean_skipping_missing, sum_or_zero
from ..session import new_run_dir
from ..sources.line_store import LineStore, months_between, shuffle_buckets, table_columns
from ..sources.tables import read_table
from .reports import CURRENT_LINES_CTE, LINE_KEY, current_lines, windowed_lines

ROLLUP_KEYS = ("country_region", "province_state", "report_date")
ROLLUP_AGGREGATES = {**dict.fromkeys(("active", "deaths", "confirmed", "recovered"), "sum"), "lat": "mean", "long_": "mean", "last_update": "last"}


def map_country_codes(lines: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``country_code`` by exact name; ``how='inner'`` drops unmapped lines.

    Lookup names are unique, so no line is repeated.  The lookup is a small
    dimension, which the planner broadcasts.
    """
    names = lookup.select(F.col("name").alias("country_region"), F.col("code").alias("country_code"))
    return lines.join(names, "country_region", how)


def build_country_day_cases(current: DataFrame, lookup: DataFrame) -> DataFrame:
    """Sum the four counts, average coordinates and count lines per code and report date."""
    mapped = map_country_codes(current, lookup)
    return mapped.groupBy("country_code", "report_date").agg(
        *[sum_or_zero(c).alias(c) for c in CASE_COUNTS],
        mean_skipping_missing("lat").alias("latitude"),
        mean_skipping_missing("long_").alias("longitude"),
        F.count(F.lit(1)).alias("lines"),
    )


def country_day_cases(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                      stop: str = PERIOD_STOP) -> DataFrame:
    """Country-day totals of active, deaths, confirmed and recovered, with centroid and line count."""
    reports = read_table(spark, tables_dir, "case_reports")
    lookup = read_table(spark, tables_dir, "country_lookup")
    return build_country_day_cases(current_lines(reports, start, stop), lookup)


def country_day_cases_stored(spark: SparkSession, tables_dir: str, start: str = PERIOD_START, stop: str = PERIOD_STOP) -> DataFrame:
    """Country-day totals from a table that stores landed lines by line, so that no line moves to find its current copy.

    Lines are stored as they land, one run for each year of landing times.
    """
    reports = read_table(spark, tables_dir, "case_reports")
    store = LineStore(spark, f"{new_run_dir(spark, 'landed-lines')}/table", table_columns(reports), shuffle_buckets(spark))
    landing_year = F.year("landed_at")
    for (year,) in reports.select(landing_year).distinct().orderBy(landing_year).collect():  # one row for each year
        store.land(reports.where(landing_year == year), str(year))
    lines = store.lines(months_between(start, stop))
    return build_country_day_cases(current_lines(lines, start, stop), read_table(spark, tables_dir, "country_lookup"))


def province_day_rollup(spark: SparkSession, tables_dir: str, start: str = PERIOD_START, stop: str = PERIOD_STOP,
                        keys=ROLLUP_KEYS, aggregates=ROLLUP_AGGREGATES) -> DataFrame:
    """Current report lines grouped by declared keys, each declared column by its own aggregate.

    ``aggregates`` maps columns to ``sum``, ``mean`` or ``last`` (the present
    value with the greatest line number).
    """
    lines = current_lines(read_table(spark, tables_dir, "case_reports"), start, stop)
    return aggregate_by_spec(lines, keys, aggregates, order="line_no")


def case_totals_by_run_lag(spark: SparkSession, tables_dir: str, start: str = PERIOD_START, stop: str = PERIOD_STOP,
                           last_lag: int = DAILY_LOOKBACK_DAYS) -> DataFrame:
    """What the daily run knows of each country's final totals, 0 to ``last_lag`` days after the report date.

    A copy of a line is the known one from the first midnight after it landed
    until the next copy replaces it.  Counts are first summed over copies
    known for the same days, so only those sums are repeated for each day.
    """
    lines = windowed_lines(read_table(spark, tables_dir, "case_reports"), start, stop)
    first_lag = F.greatest(F.date_diff(F.col("landed_at").cast("date"), F.col("report_date")) + 1, F.lit(0))
    next_lag = F.lead("first_lag").over(Window.partitionBy(*LINE_KEY).orderBy("landed_at"))
    copies = (lines.select(*LINE_KEY, "landed_at", "country_region", "confirmed", "deaths", first_lag.alias("first_lag"))
              .withColumn("next_lag", next_lag))
    counts = ("lines", "confirmed", "deaths")
    alike = (map_country_codes(copies, read_table(spark, tables_dir, "country_lookup"))
             .groupBy("country_code", "first_lag", "next_lag")
             .agg(F.count(F.lit(1)).alias("lines"), *[sum_or_zero(c).alias(c) for c in counts[1:]]))
    # -1 stands for the final totals, which take the copies that nothing replaces.
    lags = F.filter(F.sequence(F.lit(-1), F.lit(last_lag)), lambda k: F.when(k < 0, F.col("next_lag").isNull()).otherwise(
        (k >= F.col("first_lag")) & (k < F.coalesce("next_lag", F.lit(last_lag + 1)))))
    sums = (alike.withColumn("lag_days", F.explode(lags)).groupBy("country_code", "lag_days")
            .agg(*[F.sum(c).alias(c) for c in counts]))
    by_lag = F.map_from_entries(F.collect_list(F.struct("lag_days", F.struct(*counts))))  # last_lag + 2 entries at most
    countries = sums.groupBy("country_code").agg(by_lag.alias("sums")).where(F.map_contains_key("sums", F.lit(-1)))
    known = countries.select("country_code", "sums", F.explode(F.sequence(F.lit(0), F.lit(last_lag))).alias("lag_days"))

    def at(lag, count):
        return F.coalesce(F.try_element_at("sums", lag)[count], F.lit(0)).cast("long" if count == "lines" else "double")

    return known.select("country_code", "lag_days", *[at(F.col("lag_days"), c).alias(f"{c}_known") for c in counts],
                        *[at(F.lit(-1), c).alias(f"{c}_final") for c in counts])


def report_country_recode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current report line with the code its country name maps to, or null."""
    reports = read_table(spark, tables_dir, "case_reports")
    lookup = read_table(spark, tables_dir, "country_lookup")
    lines = current_lines(reports).select("file_name", "line_no", "country_region")
    return map_country_codes(lines, lookup, "left").select("file_name", "line_no", "country_region", "country_code")


def unmapped_country_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country names the lookup does not map, with lines lost and a near match.

    ``near_code`` is the code of a lookup name equal to the value after
    trimming white space and ignoring case (the smallest, if several).
    """
    reports = read_table(spark, tables_dir, "case_reports")
    lookup = read_table(spark, tables_dir, "country_lookup")
    lines = current_lines(reports).select("country_region", "report_date")
    unmapped = lines.join(lookup.select(F.col("name").alias("country_region")),
                          "country_region", "left_anti")
    per_name = unmapped.groupBy("country_region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    )
    folded = lookup.groupBy(F.lower(stripped("name")).alias("_folded")).agg(F.min("code").alias("near_code"))
    return (per_name.withColumn("_folded", F.lower(stripped("country_region")))
            .join(folded, "_folded", "left").drop("_folded"))


def code_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup names whose code is shared with another name, with the lines each contributes."""
    reports = read_table(spark, tables_dir, "case_reports")
    lookup = read_table(spark, tables_dir, "country_lookup")
    shared = lookup.withColumn("names", F.count(F.lit(1)).over(Window.partitionBy("code"))).where(F.col("names") > 1)
    lines = (current_lines(reports).groupBy("country_region").agg(F.count(F.lit(1)).alias("lines"))
             .withColumnRenamed("country_region", "name"))
    out = shared.join(lines, "name", "left")
    return out.select("name", "code", F.col("names").cast("long"), F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))


def approx_areas_per_country_day(spark: SparkSession, tables_dir: str, method: str = "exact",
                                 rsd: float = 0.01) -> DataFrame:
    """Lines and the number of distinct (province_state, admin2) areas per code and day.

    ``method='exact'`` (default) aggregates twice: first per area, then per
    code and day.  The first level spreads the largest country over its
    areas and combines on the map side, so no task holds a country's lines,
    and the count is exact.  ``method='sketch'`` merges HyperLogLog sketches
    instead (``rsd`` is their relative standard deviation), which keeps the
    shuffle to one sketch per code and day when areas are very many.
    """
    reports = read_table(spark, tables_dir, "case_reports")
    lookup = read_table(spark, tables_dir, "country_lookup")
    mapped = map_country_codes(current_lines(reports), lookup)
    if method == "sketch":
        return mapped.groupBy("country_code", "report_date").agg(
            F.count(F.lit(1)).alias("lines"),
            F.approx_count_distinct(F.struct("province_state", "admin2"), rsd).cast("long").alias("areas_estimate"),
        )
    if method != "exact":
        raise ValueError("method must be 'exact' or 'sketch'")
    per_area = mapped.groupBy("country_code", "report_date", "province_state", "admin2").agg(
        F.count(F.lit(1)).alias("_lines"))
    return per_area.groupBy("country_code", "report_date").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.count(F.lit(1)).alias("areas_estimate"),
    )


def country_report_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mapped country: span of report days and the days inside it with no line."""
    reports = read_table(spark, tables_dir, "case_reports")
    lookup = read_table(spark, tables_dir, "country_lookup")
    days = map_country_codes(current_lines(reports), lookup).select("country_code", "report_date").distinct()
    per_code = days.groupBy("country_code").agg(
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.count(F.lit(1)).alias("report_days"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return per_code.withColumn("missing_days", (span - F.col("report_days")).cast("long"))


def approx_landing_delay_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of first-landing delay (hours) per code."""
    from .reports import line_arrivals

    reports = read_table(spark, tables_dir, "case_reports")
    lookup = read_table(spark, tables_dir, "country_lookup")
    # A line's country is that of any of its copies; the current copy is used.
    names = current_lines(reports).select("file_name", "line_no", "country_region")
    arrivals = line_arrivals(reports).join(names, ["file_name", "line_no"], "inner")
    mapped = map_country_codes(arrivals, lookup)
    q = F.percentile_approx("delay_hours", [0.5, 0.95], accuracy)
    return mapped.groupBy("country_code").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "country_code", "lines", F.col("_q")[0].alias("p50_delay_hours"), F.col("_q")[1].alias("p95_delay_hours")
    )


def daily_new_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of confirmed and deaths per code; null without a previous day."""
    return build_daily_new_cases(country_day_cases(spark, tables_dir))


def build_daily_new_cases(cases: DataFrame) -> DataFrame:
    """New counts from cumulative country-day totals (previous calendar day only)."""
    w = Window.partitionBy("country_code").orderBy("report_date")
    prev_date = F.lag("report_date").over(w)
    consecutive = prev_date == F.date_sub(F.col("report_date"), 1)
    return cases.select(
        "country_code", "report_date", "confirmed", "deaths",
        F.when(consecutive, F.col("confirmed") - F.lag("confirmed").over(w)).alias("new_confirmed"),
        F.when(consecutive, F.col("deaths") - F.lag("deaths").over(w)).alias("new_deaths"),
    )


def seven_day_case_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the non-null daily new confirmed counts over the last seven calendar days."""
    daily = daily_new_cases(spark, tables_dir)
    day_no = F.datediff(F.col("report_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("country_code").orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "country_code", "report_date",
        F.count("new_confirmed").over(w).alias("days"),
        F.avg("new_confirmed").over(w).alias("avg_new_confirmed"),
    )


def country_day_fatality_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths as a percentage of confirmed cases per code and day; null when none confirmed."""
    cases = country_day_cases(spark, tables_dir)
    return cases.select("country_code", "report_date",
                        safe_ratio("deaths", "confirmed", 100.0).alias("case_fatality_pct"))


def negative_count_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas whose confirmed total falls from one report date to the next one with a value."""
    reports = read_table(spark, tables_dir, "case_reports")
    area = ["country_region", "province_state", "admin2"]
    per_day = (current_lines(reports)
               .groupBy(*area, "report_date")
               .agg(F.sum(nan_to_null("confirmed")).alias("confirmed"))
               .where(F.col("confirmed").isNotNull()))
    # Null area parts form their own series, as in a grouping.
    w = Window.partitionBy(F.struct(*area)).orderBy("report_date")
    out = per_day.select(
        *area, "report_date",
        F.lag("report_date").over(w).alias("previous_date"),
        F.lag("confirmed").over(w).alias("previous_confirmed"),
        "confirmed",
    )
    return out.where(F.col("confirmed") < F.col("previous_confirmed"))


# Reference SQL (DuckDB) for the results above, over tables registered as
# views under their own names.  Used by the tests as an independent check.

def _no_nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def country_day_cases_sql(start: str = PERIOD_START, stop: str = PERIOD_STOP) -> str:
    """Reference SQL of ``country_day_cases`` for a window of report dates."""
    return "WITH " + CURRENT_LINES_CTE + """
SELECT k.code AS country_code, c.report_date,
       """ + ",\n       ".join(f"coalesce(sum({_no_nan(c)}), 0) AS {c}" for c in CASE_COUNTS) + f""",
       avg(lat::DOUBLE) AS latitude, avg(long_::DOUBLE) AS longitude, count(*) AS lines
FROM current_lines c JOIN country_lookup k ON c.country_region = k.name
WHERE c.report_date BETWEEN DATE '{start}' AND DATE '{stop}'
GROUP BY 1, 2
"""


COUNTRY_DAY_CASES_SQL = country_day_cases_sql()

REPORT_COUNTRY_RECODE_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT c.file_name, c.line_no, c.country_region, k.code AS country_code
FROM current_lines c LEFT JOIN country_lookup k ON c.country_region = k.name
"""

UNMAPPED_COUNTRY_NAMES_SQL = "WITH " + CURRENT_LINES_CTE + """
SELECT c.country_region, count(*) AS lines, min(report_date) AS first_date, max(report_date) AS last_date,
       (SELECT min(k.code) FROM country_lookup k
        WHERE lower(regexp_replace(k.name, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))
            = lower(regexp_replace(c.country_region, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g'))) AS near_code
FROM current_lines c
WHERE c.country_region NOT IN (SELECT name FROM country_lookup)
GROUP BY 1
"""

CODE_NAME_COLLISIONS_SQL = "WITH " + CURRENT_LINES_CTE + """
, shared AS (
    SELECT name, code, count(*) OVER (PARTITION BY code) AS names FROM country_lookup)
SELECT s.name, s.code, s.names,
       (SELECT count(*) FROM current_lines c WHERE c.country_region = s.name) AS lines
FROM shared s WHERE s.names > 1
"""

COUNTRY_REPORT_GAPS_SQL = "WITH " + CURRENT_LINES_CTE + """
, days AS (
    SELECT DISTINCT k.code AS country_code, c.report_date
    FROM current_lines c JOIN country_lookup k ON c.country_region = k.name)
SELECT country_code, min(report_date) AS first_date, max(report_date) AS last_date, count(*) AS report_days,
       (max(report_date) - min(report_date) + 1 - count(*))::BIGINT AS missing_days
FROM days GROUP BY 1
"""

DAILY_NEW_CASES_SQL = "WITH cases AS (" + COUNTRY_DAY_CASES_SQL + """)
SELECT a.country_code, a.report_date, a.confirmed, a.deaths,
       a.confirmed - b.confirmed AS new_confirmed, a.deaths - b.deaths AS new_deaths
FROM cases a LEFT JOIN cases b
  ON a.country_code = b.country_code AND b.report_date = a.report_date - INTERVAL 1 DAY
"""

SEVEN_DAY_CASE_AVERAGE_SQL = "WITH daily AS (" + DAILY_NEW_CASES_SQL + """)
SELECT a.country_code, a.report_date, count(b.new_confirmed) AS days, avg(b.new_confirmed) AS avg_new_confirmed
FROM daily a LEFT JOIN daily b
  ON a.country_code = b.country_code AND b.report_date BETWEEN a.report_date - INTERVAL 6 DAY AND a.report_date
GROUP BY 1, 2
"""

COUNTRY_DAY_FATALITY_RATIO_SQL = "WITH cases AS (" + COUNTRY_DAY_CASES_SQL + """)
SELECT country_code, report_date,
       CASE WHEN confirmed = 0 THEN NULL ELSE deaths / confirmed * 100 END AS case_fatality_pct
FROM cases
"""

NEGATIVE_COUNT_CORRECTIONS_SQL = "WITH " + CURRENT_LINES_CTE + """
, per_day AS (
    SELECT country_region, province_state, admin2, report_date, sum(confirmed) AS confirmed
    FROM current_lines GROUP BY ALL HAVING count(confirmed) > 0),
ordered AS (
    SELECT *, lag(report_date) OVER w AS previous_date, lag(confirmed) OVER w AS previous_confirmed
    FROM per_day
    WINDOW w AS (PARTITION BY country_region, province_state, admin2 ORDER BY report_date))
SELECT country_region, province_state, admin2, report_date, previous_date, previous_confirmed, confirmed
FROM ordered WHERE confirmed < previous_confirmed
"""

PROVINCE_DAY_ROLLUP_SQL = f"""
WITH {CURRENT_LINES_CTE}
SELECT country_region, province_state, report_date,
       coalesce(sum(active) FILTER (NOT isnan(active)), 0) AS active, coalesce(sum(deaths) FILTER (NOT isnan(deaths)), 0) AS deaths,
       coalesce(sum(confirmed) FILTER (NOT isnan(confirmed)), 0) AS confirmed,
       coalesce(sum(recovered) FILTER (NOT isnan(recovered)), 0) AS recovered,
       avg(lat::DOUBLE) FILTER (NOT isnan(lat)) AS lat, avg(long_::DOUBLE) FILTER (NOT isnan(long_)) AS long_,
       arg_max(last_update, line_no) FILTER (last_update IS NOT NULL) AS last_update
FROM current_lines WHERE report_date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_STOP}'
GROUP BY ALL
"""

CASE_TOTALS_BY_RUN_LAG_SQL = f"""
WITH copies AS (
    SELECT DISTINCT file_name, line_no, landed_at, country_region, strptime(left(file_name, 10), '%m-%d-%Y') AS day,
           CASE WHEN isnan(confirmed) THEN NULL ELSE confirmed END AS confirmed,
           CASE WHEN isnan(deaths) THEN NULL ELSE deaths END AS deaths
    FROM case_reports
    WHERE strptime(left(file_name, 10), '%m-%d-%Y') BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_STOP}'),
lags AS (SELECT unnest(range({DAILY_LOOKBACK_DAYS + 1}))::INT AS lag_days),
known AS (
    SELECT code, lag_days, count(*) AS lines, sum(confirmed) AS confirmed, sum(deaths) AS deaths
    FROM (SELECT *, row_number() OVER (PARTITION BY lag_days, file_name, line_no ORDER BY landed_at DESC) AS rn
          FROM copies, lags WHERE landed_at < day + to_days(lag_days)) c
    JOIN country_lookup ON country_region = name WHERE rn = 1 GROUP BY ALL),
final AS (
    SELECT code, count(*) AS lines, sum(confirmed) AS confirmed, sum(deaths) AS deaths
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at DESC) AS rn FROM copies) c
    JOIN country_lookup ON country_region = name WHERE rn = 1 GROUP BY ALL)
SELECT f.code AS country_code, l.lag_days, coalesce(k.lines, 0) AS lines_known,
       coalesce(k.confirmed, 0) AS confirmed_known, coalesce(k.deaths, 0) AS deaths_known,
       f.lines AS lines_final, coalesce(f.confirmed, 0) AS confirmed_final, coalesce(f.deaths, 0) AS deaths_final
FROM final f CROSS JOIN lags l LEFT JOIN known k ON k.code = f.code AND k.lag_days = l.lag_days
"""
