"""Country-day policy measures from the policy-measure file.

The file holds one line per jurisdiction (country or sub-national region)
and day, with 19 measure levels and indices.  Missing cells are carried
forward from earlier lines in file order; the panel job does that across the
whole windowed file, so values can flow from one jurisdiction into the next.
``policy_forward_fill_by_jurisdiction`` is the corrected variant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import MEASURE_INPUTS, PERIOD_START, PERIOD_STOP, POLICY_MEASURES
from ..functions.calendar import compact_date, week_monday
from ..functions.numeric import differs
from ..operators.ordered import DEFAULT_BUCKET_WIDTH, forward_fill, order_bucket
from ..sources.tables import read_table


def windowed_policy(policy: DataFrame, start, stop) -> DataFrame:
    """Policy lines whose ``yyyyMMdd`` day lies in the window; ``date`` becomes a date.

    The stored number is compared, so the scan itself skips other days.
    """
    first, last = (int(str(day)[:10].replace("-", "")) for day in (start, stop))
    return policy.where(F.col("date").between(first, last)).withColumn("date", compact_date("date"))


def fill_measures(policy: DataFrame, by_jurisdiction: bool = False,
                  bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Forward-fill the 19 measures in ``line_no`` order.

    Line numbers are unique, so ``line_no`` buckets of ``bucket_width`` bound
    the rows any task sorts, even for one jurisdiction holding a third of the
    file.
    """
    keys = ("country_code", "region_code") if by_jurisdiction else ()
    return forward_fill(policy, MEASURE_INPUTS, "line_no", partition_by=keys,
                        bucket=order_bucket("line_no", bucket_width))


def allowed_codes(lookup: DataFrame) -> DataFrame:
    """The distinct lookup codes, for semi joins."""
    return lookup.select(F.col("code").alias("country_code")).distinct()


def build_country_day_policy(policy: DataFrame, lookup: DataFrame, start, stop,
                             bucket_width: int = DEFAULT_BUCKET_WIDTH, by_jurisdiction: bool = False) -> DataFrame:
    """Window, fill in file order, keep known codes, then average per code and day.

    ``by_jurisdiction`` fills each jurisdiction from its own earlier lines
    instead of from any earlier line of the file.
    """
    filled = fill_measures(windowed_policy(policy, start, stop), by_jurisdiction=by_jurisdiction,
                           bucket_width=bucket_width)
    kept = filled.join(allowed_codes(lookup), "country_code", "left_semi")
    return kept.groupBy("country_code", "date").agg(
        *[F.avg(F.col(src).cast("double")).alias(dst) for src, dst in POLICY_MEASURES]
    )


def country_day_policy(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                       stop: str = PERIOD_STOP, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Mean filled policy measures per allow-listed code and day."""
    policy = read_table(spark, tables_dir, "policy_records")
    lookup = read_table(spark, tables_dir, "country_lookup")
    return build_country_day_policy(policy, lookup, start, stop, bucket_width)


def policy_forward_fill(spark: SparkSession, tables_dir: str,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every policy line with its measures filled from earlier lines of the whole file."""
    policy = read_table(spark, tables_dir, "policy_records").select("line_no", *MEASURE_INPUTS)
    return fill_measures(policy, bucket_width=bucket_width)


def policy_forward_fill_by_jurisdiction(spark: SparkSession, tables_dir: str,
                                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every policy line filled only from earlier lines of its own jurisdiction."""
    policy = read_table(spark, tables_dir, "policy_records").select(
        "line_no", "country_code", "region_code", *MEASURE_INPUTS)
    return fill_measures(policy, by_jurisdiction=True, bucket_width=bucket_width).select("line_no", *MEASURE_INPUTS)


def fill_with_origin(policy: DataFrame, about: Sequence[str], bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Each measure as a struct: the value after the fill, and the columns ``about`` of the line it stands in.

    The fill is that of ``fill_measures``, in ``line_no`` order; a measure
    without any earlier value is null.
    """
    told = policy.withColumns({
        m: F.when(F.col(m).isNotNull(), F.struct(F.col(m).alias("value"), *about)) for m in MEASURE_INPUTS})
    return forward_fill(told, MEASURE_INPUTS, "line_no", bucket=order_bucket("line_no", bucket_width))


def policy_fill_origin(spark: SparkSession, tables_dir: str, start: str = PERIOD_START, stop: str = PERIOD_STOP,
                       bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every measure that the panel's fill supplies, with the line the value was copied from.

    Shows how old a filled value is, and whether it comes from another
    country or region.
    """
    about = ("line_no", "country_code", "region_code", "date")
    policy = windowed_policy(read_table(spark, tables_dir, "policy_records"), start, stop)
    lines = policy.select(*about[:3], F.date_format("date", "yyyyMMdd").cast("long").alias("date"), *MEASURE_INPUTS)
    filled = fill_with_origin(lines, about, bucket_width)
    cells = F.array_compact(F.array(*[
        F.when(F.col(f"{m}.line_no") != F.col("line_no"), F.struct(F.lit(m).alias("measure"), F.struct(
            F.col(f"{m}.value").cast("double").alias("value"), *[f"{m}.{name}" for name in about]).alias("origin")))
        for m in MEASURE_INPUTS]))
    return filled.select("line_no", F.inline(cells)).select(
        "line_no", "measure", "origin.value", *[F.col(f"origin.{name}").alias(f"source_{name}") for name in about])


def policy_level_changes(spark: SparkSession, tables_dir: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every change of a national measure: which, when, from what level to what level.

    The series of a country are ordered by date, then line number.  All
    measures of a line are compared at once with their previous non-null
    values.  Those come from the bucketed fill: a bucket holds lines of one
    country and day, ``bucket_width`` at most, however many a country has.
    """
    policy = read_table(spark, tables_dir, "policy_records").where(F.col("region_code").isNull())
    lines = policy.select("line_no", "country_code", compact_date("date").alias("date"), *MEASURE_INPUTS)
    bucket = F.struct("date", order_bucket("line_no", bucket_width).alias("lines"))
    with_previous = forward_fill(lines, MEASURE_INPUTS, "line_no", partition_by=("country_code",),
                                 bucket=bucket, include_current=False, suffix="_previous")
    changes = F.array_compact(F.array(*[
        F.when(F.col(m) != F.col(f"{m}_previous"), F.struct(
            F.lit(m).alias("measure"), F.col(f"{m}_previous").cast("double").alias("previous_value"),
            F.col(m).cast("double").alias("new_value")))
        for m in MEASURE_INPUTS]))
    return with_previous.select("line_no", "country_code", "date", F.inline(changes))


def policy_fill_leakage(spark: SparkSession, tables_dir: str, start: str = PERIOD_START,
                        stop: str = PERIOD_STOP, tolerance: float = 1e-9) -> DataFrame:
    """Country-days whose policy means change when the fill stays inside each jurisdiction.

    The panel fills missing cells from any earlier line of the file, so a
    value can leak from one country or region into the next.  This report
    joins the two fills on (code, day) and keeps the days where any measure
    differs (or is present in only one), with the number of such measures
    and the stringency under both fills.
    """
    policy = read_table(spark, tables_dir, "policy_records")
    lookup = read_table(spark, tables_dir, "country_lookup")
    across = build_country_day_policy(policy, lookup, start, stop)
    within = build_country_day_policy(policy, lookup, start, stop, by_jurisdiction=True)
    a = across.select("country_code", "date", *[F.col(m).alias(f"a_{m}") for _, m in POLICY_MEASURES])
    w = within.select("country_code", "date", *[F.col(m).alias(f"w_{m}") for _, m in POLICY_MEASURES])
    both = a.join(w, ["country_code", "date"], "inner")

    changed = sum((differs(F.col(f"a_{m}"), F.col(f"w_{m}"), tolerance).cast("int") for _, m in POLICY_MEASURES), F.lit(0))
    return both.select("country_code", "date", changed.cast("long").alias("measures_changed"),
                       F.col("a_stringency").alias("stringency_across"),
                       F.col("w_stringency").alias("stringency_within")).where(F.col("measures_changed") > 0)


def weekly_policy_stringency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and maximum of the country-day stringency means over each ISO week."""
    daily = country_day_policy(spark, tables_dir)
    return daily.groupBy("country_code", week_monday("date").alias("week_monday")).agg(
        F.count("stringency").alias("days"),
        F.avg("stringency").alias("mean_stringency"),
        F.max("stringency").alias("max_stringency"),
    )


__all__ = [
    "build_country_day_policy",
    "country_day_policy",
    "fill_measures",
    "fill_with_origin",
    "policy_forward_fill",
    "policy_forward_fill_by_jurisdiction",
    "policy_fill_leakage",
    "policy_fill_origin",
    "policy_level_changes",
    "weekly_policy_stringency",
    "windowed_policy",
]


# Reference SQL (DuckDB) for the results above, over tables registered as
# views under their own names.  Used by the tests as an independent check.

def _fill_sql(partition: str = "") -> str:
    over = f"OVER ({partition} ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return ",\n       ".join(f"last_value({m} IGNORE NULLS) {over} AS {m}" for m in MEASURE_INPUTS)


POLICY_FORWARD_FILL_SQL = """
SELECT line_no,
       """ + _fill_sql() + """
FROM policy_records
"""

POLICY_FORWARD_FILL_BY_JURISDICTION_SQL = """
SELECT line_no,
       """ + _fill_sql("PARTITION BY country_code, region_code") + """
FROM policy_records
"""

def country_day_policy_sql(start: str = PERIOD_START, stop: str = PERIOD_STOP, by_jurisdiction: bool = False) -> str:
    """Reference SQL of ``country_day_policy`` for a window of days."""
    partition = "PARTITION BY country_code, region_code" if by_jurisdiction else ""
    return f"""
WITH windowed AS (
    SELECT * REPLACE (strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date) FROM policy_records
    WHERE strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE BETWEEN DATE '{start}' AND DATE '{stop}'),
filled AS (
    SELECT country_code, date,
           """ + _fill_sql(partition) + """
    FROM windowed)
SELECT country_code, date,
       """ + ",\n       ".join(f"avg({src}::DOUBLE) AS {dst}" for src, dst in POLICY_MEASURES) + """
FROM filled WHERE country_code IN (SELECT code FROM country_lookup)
GROUP BY 1, 2
"""


COUNTRY_DAY_POLICY_SQL = country_day_policy_sql()

WEEKLY_POLICY_STRINGENCY_SQL = "WITH daily AS (" + COUNTRY_DAY_POLICY_SQL + """)
SELECT country_code, date_trunc('week', date)::DATE AS week_monday, count(stringency) AS days,
       avg(stringency) AS mean_stringency, max(stringency) AS max_stringency
FROM daily GROUP BY 1, 2
"""

POLICY_LEVEL_CHANGES_SQL = """
WITH national AS (
    SELECT * FROM policy_records WHERE region_code IS NULL),
long AS (
    """ + "\n    UNION ALL ".join(
    f"SELECT line_no, country_code, strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS date, "
    f"'{m}' AS measure, {m}::DOUBLE AS value FROM national" for m in MEASURE_INPUTS) + """),
prev AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (
        PARTITION BY country_code, measure ORDER BY date, line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_value
    FROM long)
SELECT line_no, country_code, date, measure, previous_value, value AS new_value
FROM prev WHERE value IS NOT NULL AND previous_value IS NOT NULL AND value <> previous_value
"""

POLICY_FILL_LEAKAGE_SQL = (
    "WITH across AS (" + COUNTRY_DAY_POLICY_SQL + "), within AS ("
    + country_day_policy_sql(by_jurisdiction=True) + """), pairs AS (
    SELECT a.country_code, a.date, """ + " + ".join(
        f"(CASE WHEN a.{m} IS NULL AND w.{m} IS NULL THEN 0 WHEN a.{m} IS NULL OR w.{m} IS NULL THEN 1 "
        f"WHEN abs(a.{m} - w.{m}) > 1e-9 THEN 1 ELSE 0 END)" for _, m in POLICY_MEASURES) + """ AS measures_changed,
           a.stringency AS stringency_across, w.stringency AS stringency_within
    FROM across a JOIN within w ON a.country_code = w.country_code AND a.date = w.date)
SELECT * FROM pairs WHERE measures_changed > 0
""")

POLICY_FILL_ORIGIN_SQL = f"""
WITH windowed AS (
    SELECT * FROM policy_records
    WHERE date BETWEEN {PERIOD_START.replace("-", "")} AND {PERIOD_STOP.replace("-", "")}),
cells AS (
    """ + "\n    UNION ALL ".join(
    f"SELECT line_no, '{m}' AS measure, last_value(CASE WHEN {m} IS NOT NULL THEN line_no END IGNORE NULLS) OVER ("
    f"ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS source_line_no FROM windowed" for m in MEASURE_INPUTS) + """),
own AS (
    """ + "\n    UNION ALL ".join(
    f"SELECT line_no, '{m}' AS measure, {m}::DOUBLE AS value, country_code, region_code, date FROM windowed" for m in MEASURE_INPUTS) + """)
SELECT c.line_no, c.measure, o.value, c.source_line_no, o.country_code AS source_country_code,
       o.region_code AS source_region_code, o.date AS source_date
FROM cells c JOIN own o ON o.line_no = c.source_line_no AND o.measure = c.measure
WHERE c.source_line_no <> c.line_no
"""
