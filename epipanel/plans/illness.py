"""Weekly illness-visit and hospitalisation-rate records from stored feed payloads.

Records come back in many payloads: the same region-week is re-sent with a
later ``issue`` and revised values.  Row builders keep every revision (with
``issue``, ``fetched_at`` and ``payload_id`` available for ordering); the
*latest* record of a key is the highest issue, then the later fetch, then
the higher payload id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import STATE_CODES
from ..functions.calendar import iso_text, season_of, week_start_date, week_start_sunday, year_week
from ..functions.numeric import per_capita, rate_to_count
from ..functions.text import record_id, subdivision_code
from ..operators.ordered import latest_per_key
from ..sources.feeds import (
    HOSP_FIELDS,
    ILI_FIELDS,
    RECORD_FIELDS,
    distinct_payloads,
    feed_record_rows,
    parse_payloads,
    unwrap_records,
    usable_records,
)
from ..session import new_run_dir, work_table
from ..sinks.quarantine import write_quarantine
from ..sources.tables import read_table
from .population import STATE_POPULATION_NEWEST_PER_STATE_SQL, build_state_population_newest

ORDER_FIELDS = ("issue", "fetched_at", "payload_id")

ILI_COLUMNS = ("payload_id", "region", *ILI_FIELDS, "timestamp", "id_")
HOSP_COLUMNS = ("payload_id", "location", *HOSP_FIELDS, "timestamp", "id_")


def newest_first() -> list[Column]:
    """Order that puts a key's latest record first."""
    return [F.col("issue").desc_nulls_last(), F.col("fetched_at").desc_nulls_last(),
            F.col("payload_id").desc_nulls_last()]


def oldest_first() -> list[Column]:
    """Order that puts a key's earliest record first."""
    return [F.col("issue").asc_nulls_last(), F.col("fetched_at").asc_nulls_last(),
            F.col("payload_id").asc_nulls_last()]


def build_illness_rows(records: DataFrame, week_start=week_start_date, keep_order: bool = False,
                       more_fields: Sequence[str] = ()) -> DataFrame:
    """Illness-visit rows: ``US-`` + upper-cased region, week start date, region-week id.

    ``week_start`` maps an epiweek to its first day (ISO Monday by default,
    or ``week_start_sunday``).  With ``keep_order`` the ordering fields stay,
    and so do the record fields named in ``more_fields``.
    """
    ili = records.where(F.col("endpoint") == "ili")
    region = subdivision_code("region", case="upper")
    ts = iso_text(week_start(F.col("epiweek")))
    more = [*(["issue", "fetched_at"] if keep_order else []), *[f"`{name}`" for name in more_fields]]
    out = ili.select("payload_id", region.alias("region"), *ILI_FIELDS, ts.alias("timestamp"), *more)
    out = out.withColumn("id_", record_id("region", "timestamp"))
    return out.select(*ILI_COLUMNS, *more)


def build_hosp_rows(records: DataFrame, keep_order: bool = False) -> DataFrame:
    """Hospitalisation-rate rows: ``US-`` + location as given, week Monday, location-week id."""
    hosp = records.where(F.col("endpoint") == "hosp")
    out = hosp.select("payload_id", subdivision_code("location").alias("location"), *HOSP_FIELDS,
                      iso_text(week_start_date(F.col("epiweek"))).alias("timestamp"),
                      *(["issue", "fetched_at"] if keep_order else []))
    out = out.withColumn("id_", record_id("location", "timestamp"))
    return out.select(*HOSP_COLUMNS, *(["issue", "fetched_at"] if keep_order else []))


def _records(spark: SparkSession, tables_dir: str, endpoint: str | None = None) -> DataFrame:
    return usable_records(read_table(spark, tables_dir, "feed_payloads"), endpoint)


def ili_region_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every illness-visit record as a region-week row, revisions included."""
    return build_illness_rows(_records(spark, tables_dir, "ili"))


def ili_region_week_sunday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Illness rows dated by the Sunday that starts each epidemiological week."""
    return build_illness_rows(_records(spark, tables_dir, "ili"), week_start=week_start_sunday)


def hosp_location_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hospitalisation-rate record as a location-week row, revisions included."""
    return build_hosp_rows(_records(spark, tables_dir, "hosp"))


def feed_record_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every usable payload's record array, for both endpoints."""
    return feed_record_rows(usable_records(read_table(spark, tables_dir, "feed_payloads"), odd_elements=True))


def build_payload_audit(payloads: DataFrame) -> DataFrame:
    """One row per payload id: copies, status and record count."""
    copies = payloads.groupBy("payload_id").agg(F.count(F.lit(1)).alias("copies"))
    parsed = parse_payloads(distinct_payloads(payloads))
    return parsed.join(copies, "payload_id", "inner").select(
        "payload_id", "endpoint", "http_status", "fetched_at", "copies", "status",
        F.col("record_count").alias("records"),
    )


def feed_payload_audit(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Classify every stored payload; those not ``ok`` are written to a quarantine folder.

    The folder is ``quarantine_dir``, or a fresh folder below the work root.
    """
    payloads = read_table(spark, tables_dir, "feed_payloads")
    audit = work_table(build_payload_audit(payloads), "payload-audit")
    bad = distinct_payloads(payloads).join(audit.where(F.col("status") != "ok").select("payload_id", "status"),
                                           "payload_id", "inner")
    write_quarantine(bad, quarantine_dir or new_run_dir(spark, "payload-quarantine"))
    return audit


def latest_records(rows: DataFrame, keys) -> DataFrame:
    """The latest record of each key (highest issue, later fetch, higher payload id)."""
    return latest_per_key(rows, list(keys), newest_first())


def _state_filter(col: Column) -> Column:
    return F.lower(col).isin(list(STATE_CODES))


def ili_revision_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and epiweek: records, distinct issues, first/last issue and wili."""
    rows = build_illness_rows(_records(spark, tables_dir, "ili"), keep_order=True)
    # Records without an issue take part in counts but never in first/last.
    first_key = F.when(F.col("issue").isNotNull(), F.struct(*[F.col(c) for c in ORDER_FIELDS]))
    return rows.groupBy("region", "epiweek").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("issue").alias("issues"),
        F.min("issue").alias("first_issue"),
        F.max("issue").alias("last_issue"),
        F.min_by("wili", first_key).alias("first_wili"),
        F.max_by("wili", first_key).alias("last_wili"),
    )


def ili_week_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State-weeks with no illness record in any usable payload.

    Weeks are those seen in any illness record.  The 51 states are a
    literal array exploded per week, so no cross join is planned.
    """
    ili = _records(spark, tables_dir, "ili")
    weeks = ili.select("epiweek").where(F.col("epiweek").isNotNull()).distinct()
    grid = weeks.select("epiweek", F.explode(F.array(*[F.lit(s) for s in STATE_CODES])).alias("_state"))
    seen = ili.select(F.lower("region").alias("_state"), "epiweek").distinct()
    gaps = grid.join(seen, ["_state", "epiweek"], "left_anti")
    return gaps.select(subdivision_code("_state", case="upper").alias("region"), "epiweek")


def _latest_by_place(records: DataFrame, endpoint: str, value_cols) -> DataFrame:
    rows = records.where(F.col("endpoint") == endpoint)
    place = "region" if endpoint == "ili" else "location"
    rows = rows.withColumn("_place", F.upper(F.col(place)))
    latest = latest_records(rows, ["_place", "epiweek"])
    return latest.select("_place", "epiweek", *value_cols)


def ili_hosp_state_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest illness-visit and hospitalisation rates side by side per state and week."""
    records = _records(spark, tables_dir)
    records = records.where(_state_filter(F.coalesce(F.col("region"), F.col("location"))))
    ili = _latest_by_place(records, "ili", [F.col("wili"), F.col("issue").alias("ili_issue")])
    hosp = _latest_by_place(records, "hosp", [F.col("rate_overall"), F.col("issue").alias("hosp_issue")])
    both = ili.join(hosp, ["_place", "epiweek"], "inner")
    return both.select(subdivision_code("_place").alias("region"), "epiweek", "wili", "ili_issue",
                       "rate_overall", "hosp_issue")


def latest_illness(records: DataFrame, states_only: bool = False) -> DataFrame:
    """Latest illness record per upper-cased region and epiweek."""
    ili = records.where(F.col("endpoint") == "ili")
    if states_only:
        ili = ili.where(_state_filter(F.col("region")))
    ili = ili.withColumn("_region", F.upper("region"))
    return latest_records(ili, ["_region", "epiweek"])


def ili_issue_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far illness figures issued at each lag sit from the final figure, per region.

    Every record is compared with the latest record of its region-week
    (highest issue, then later fetch, then higher payload id).  Per region
    and lag (weeks between the epiweek and the issue): records, records
    whose wili differs from the final one, and the mean and largest absolute
    difference.  Shows how long revisions keep arriving and how large they
    are.
    """
    records = _records(spark, tables_dir, "ili").withColumn("_region", F.upper("region"))
    final = latest_records(records, ["_region", "epiweek"]).select(
        "_region", "epiweek", F.col("wili").alias("_final_wili"))
    paired = records.join(final, ["_region", "epiweek"], "inner")
    gap = F.abs(F.col("wili") - F.col("_final_wili"))
    return paired.groupBy(subdivision_code("_region").alias("region"), "lag").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(~F.col("wili").eqNullSafe(F.col("_final_wili")), 1)).alias("revised"),
        F.avg(gap).alias("mean_abs_change"),
        F.max(gap).alias("max_abs_change"),
    )


def request_gaps(spark: SparkSession, tables_dir: str, endpoint: str = "ili") -> DataFrame:
    """Requested place-weeks that a valid payload of ``endpoint`` came back without.

    Each payload's request names its places (``regions=`` for illness
    visits, ``locations=`` for hospitalisation rates) and a
    ``YYYYWW-YYYYWW`` week range.  For every payload with status 200 and a
    JSON object body (including empty envelopes), the requested place-week
    grid is built on the executors and the records that came back are
    removed; what is left is a gap in the source, not in fetching.  One row
    per payload, place (``US-`` + upper-cased code) and epiweek.
    """
    param, place, out = ("regions", "region", "region") if endpoint == "ili" else ("locations", "location", "location")
    payloads = distinct_payloads(read_table(spark, tables_dir, "feed_payloads")).where(F.col("endpoint") == endpoint)
    parsed = parse_payloads(payloads)
    valid = parsed.where(F.col("status").isin("ok", "empty")).select("payload_id", "request_url")
    first_week = week_start_date(F.regexp_extract("request_url", r"epiweeks=(\d{6})-(\d{6})", 1))
    last_week = week_start_date(F.regexp_extract("request_url", r"epiweeks=(\d{6})-(\d{6})", 2))
    mondays = F.when(first_week <= last_week, F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS")))
    places = F.split(F.regexp_extract("request_url", param + r"=([^&]+)", 1), ",")
    grid = (valid.select("payload_id", F.explode(places).alias("_place"), mondays.alias("_mondays"))
            .select("payload_id", F.lower("_place").alias("_place"), F.explode("_mondays").alias("_monday"))
            .select("payload_id", "_place", year_week("_monday").cast("int").alias("epiweek")))
    got = unwrap_records(parsed).select("payload_id", F.lower(place).alias("_place"), "epiweek").distinct()
    gaps = grid.join(got, ["payload_id", "_place", "epiweek"], "left_anti")
    return gaps.select("payload_id", subdivision_code("_place", case="upper").alias(out), "epiweek")


def ili_request_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested region-weeks that a valid illness payload came back without."""
    return request_gaps(spark, tables_dir, "ili")


def hosp_request_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested location-weeks that a valid hospitalisation payload came back without."""
    return request_gaps(spark, tables_dir, "hosp")


def state_week_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest illness visits and hospitalisation rate side by side per state and week.

    Places are the 51 state and dc codes, compared without case on both
    feeds.  One row per state-week with a record on either feed (a full
    outer join of two tables that hold one row per key, so no key is hot).
    ``est_patients`` applies the hospitalisation rate (per 100) to the
    state's newest population; ``missing`` names the feed without a record
    (``ili`` or ``hosp``), null when both have one.
    """
    records = _records(spark, tables_dir)
    ili = latest_illness(records, states_only=True).select(
        F.col("_region").alias("_place"), "epiweek", "wili", "num_ili", F.lit(True).alias("_has_ili"))
    hosp = _latest_by_place(records.where(_state_filter(F.col("location"))), "hosp",
                            [F.col("rate_overall"), F.lit(True).alias("_has_hosp")])
    both = ili.join(hosp, ["_place", "epiweek"], "full")
    pop = build_state_population_newest(read_table(spark, tables_dir, "state_population")).select(
        F.col("location").alias("region"), "population")
    rows = both.select(
        subdivision_code("_place").alias("region"), "epiweek", "wili", "num_ili", "rate_overall",
        F.when(F.col("_has_ili").isNull(), F.lit("ili")).when(F.col("_has_hosp").isNull(), F.lit("hosp"))
        .alias("missing"))
    joined = rows.join(pop, "region", "left")
    return joined.select("region", "epiweek", "wili", "num_ili", "rate_overall", "population",
                         rate_to_count("population", "rate_overall").alias("est_patients"), "missing")


def ili_season_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and season: weeks reported and the week of highest latest wili."""
    latest = latest_illness(_records(spark, tables_dir, "ili"))
    rows = latest.select(subdivision_code("_region").alias("region"), season_of("epiweek").alias("season"),
                         "epiweek", "wili")
    # Greatest wili first, ties to the earliest week; null wili never wins.
    peak_key = F.when(F.col("wili").isNotNull(), F.struct(F.col("wili"), (-F.col("epiweek")).alias("w")))
    return rows.groupBy("region", "season").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.max_by("epiweek", peak_key).alias("peak_epiweek"),
        F.max(F.col("wili")).alias("peak_wili"),
    )


def ili_per_100k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest illness visits per 100,000 residents per state and week."""
    latest = latest_illness(_records(spark, tables_dir, "ili"), states_only=True)
    pop = build_state_population_newest(read_table(spark, tables_dir, "state_population"))
    rows = latest.select(subdivision_code("_region").alias("region"), "epiweek", "num_ili")
    joined = rows.join(pop.select(F.col("location").alias("region"), "population"), "region", "left")
    return joined.select("region", "epiweek", "num_ili", "population",
                         per_capita("num_ili", "population").alias("ili_per_100k"))


def approx_weekly_ili_median(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of the latest state wili per week."""
    latest = latest_illness(_records(spark, tables_dir, "ili"), states_only=True).where(F.col("wili").isNotNull())
    return latest.groupBy("epiweek").agg(
        F.count(F.lit(1)).alias("states"),
        F.percentile_approx("wili", 0.5, accuracy).alias("median_wili"),
    )


def epiweek_week_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each epiweek in the feeds as ISO Monday, starting Sunday and year-week text.

    Epiweeks come from every record of payloads with status 200 and a JSON
    object body, including payloads whose array is empty.
    """
    payloads = read_table(spark, tables_dir, "feed_payloads")
    records = usable_records(payloads)
    weeks = records.select("epiweek").where(F.col("epiweek").isNotNull()).distinct()
    monday = week_start_date(F.col("epiweek"))
    return weeks.select("epiweek", monday.alias("iso_monday"),
                        week_start_sunday(F.col("epiweek")).alias("sunday_start"),
                        year_week(monday).alias("year_week"))


# Reference SQL (DuckDB) for the results above, over tables registered as
# views under their own names.  Used by the tests as an independent check.

_DUCK_TYPES = {"string": "VARCHAR", "int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE"}
_RECORD_JSON_TYPE = "[{" + ",".join(f'"{n}":"{_DUCK_TYPES[t]}"' for n, t in RECORD_FIELDS) + "}]"

FEED_RECORDS_CTE = """payloads AS (
    SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id),
usable AS (
    SELECT payload_id, endpoint, fetched_at,
           from_json(json_extract(body, '$.epidata'), '""" + _RECORD_JSON_TYPE + """') AS recs
    FROM payloads
    WHERE http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*\\{')),
records AS (
    SELECT payload_id, endpoint, fetched_at, (generate_subscripts(recs, 1) - 1)::INTEGER AS position,
           unnest(recs) AS rec
    FROM usable),
flat AS (
    SELECT payload_id, endpoint, fetched_at, position, rec.* FROM records)"""


def week_start_sql(epiweek: str, sunday: bool = False) -> str:
    year = f"CAST(left(CAST({epiweek} AS VARCHAR), 4) AS INTEGER)"
    week = f"CAST(right(CAST({epiweek} AS VARCHAR), 2) AS INTEGER)"
    jan4 = f"make_date({year}, 1, 4)"
    start = f"({jan4} - CAST(dayofweek({jan4}) AS INTEGER))" if sunday else f"date_trunc('week', {jan4})::DATE"
    return f"CAST({start} + CAST(({week} - 1) * 7 AS INTEGER) AS DATE)"


def _illness_sql(sunday: bool = False) -> str:
    ts = f"strftime({week_start_sql('epiweek', sunday)}, '%Y-%m-%d')"
    return "WITH " + FEED_RECORDS_CTE + f"""
SELECT payload_id, 'US-' || upper(region) AS region, epiweek, lag, num_ili, num_patients, num_providers, wili, ili,
       {ts} AS timestamp, 'US-' || upper(region) || {ts} AS id_
FROM flat WHERE endpoint = 'ili'
"""


ILI_REGION_WEEK_SQL = _illness_sql()
ILI_REGION_WEEK_SUNDAY_SQL = _illness_sql(sunday=True)

_HOSP_TS = f"strftime({week_start_sql('epiweek')}, '%Y-%m-%d')"
HOSP_LOCATION_WEEK_SQL = "WITH " + FEED_RECORDS_CTE + f"""
SELECT payload_id, 'US-' || location AS location, epiweek, lag, rate_age_0, rate_age_1, rate_age_2, rate_age_3,
       rate_age_4, rate_overall, {_HOSP_TS} AS timestamp, 'US-' || location || {_HOSP_TS} AS id_
FROM flat WHERE endpoint = 'hosp'
"""

FEED_RECORD_UNWRAP_SQL = "WITH " + FEED_RECORDS_CTE + """
SELECT payload_id, endpoint, fetched_at, position,
       CASE WHEN endpoint = 'ili' THEN region ELSE location END AS place, epiweek, issue, lag, release_date
FROM flat
"""

FEED_PAYLOAD_AUDIT_SQL = """
WITH copies AS (SELECT payload_id, count(*) AS copies FROM feed_payloads GROUP BY 1),
payloads AS (SELECT DISTINCT ON (payload_id) * FROM feed_payloads ORDER BY payload_id),
classified AS (
    SELECT *, json_valid(body) AND regexp_matches(body, '^\\s*\\{') AS is_object,
           CASE WHEN json_valid(body) THEN json_array_length(body, '$.epidata') END AS n
    FROM payloads)
SELECT payload_id, endpoint, http_status, fetched_at, copies,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN NOT is_object THEN 'malformed'
            WHEN coalesce(n, 0) = 0 THEN 'empty'
            ELSE 'ok' END AS status,
       CASE WHEN http_status = 200 AND is_object THEN coalesce(n, 0) ELSE 0 END::BIGINT AS records
FROM classified JOIN copies USING (payload_id)
"""

_LATEST = "ORDER BY issue DESC NULLS LAST, fetched_at DESC NULLS LAST, payload_id DESC NULLS LAST"
_STATES = ", ".join(f"'{s}'" for s in STATE_CODES)

ILI_REVISION_SUMMARY_SQL = "WITH " + FEED_RECORDS_CTE + """
, ili AS (SELECT *, 'US-' || upper(region) AS r FROM flat WHERE endpoint = 'ili')
SELECT r AS region, epiweek, count(*) AS records, count(DISTINCT issue) AS issues,
       min(issue) AS first_issue, max(issue) AS last_issue,
       arg_min(wili, (issue, fetched_at, payload_id)) FILTER (WHERE issue IS NOT NULL) AS first_wili,
       arg_max(wili, (issue, fetched_at, payload_id)) FILTER (WHERE issue IS NOT NULL) AS last_wili
FROM ili GROUP BY 1, 2
"""

ILI_WEEK_COVERAGE_GAPS_SQL = "WITH " + FEED_RECORDS_CTE + """
, ili AS (SELECT * FROM flat WHERE endpoint = 'ili'),
weeks AS (SELECT DISTINCT epiweek FROM ili WHERE epiweek IS NOT NULL),
states AS (SELECT unnest([""" + _STATES + """]) AS code)
SELECT 'US-' || upper(s.code) AS region, w.epiweek
FROM weeks w, states s
WHERE NOT EXISTS (SELECT 1 FROM ili i WHERE lower(i.region) = s.code AND i.epiweek = w.epiweek)
"""

_LATEST_BY_PLACE = "WITH " + FEED_RECORDS_CTE + """
, latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, upper(CASE WHEN endpoint = 'ili' THEN region ELSE location END) AS place,
               row_number() OVER (PARTITION BY endpoint, upper(CASE WHEN endpoint = 'ili' THEN region ELSE location END),
                                  epiweek """ + _LATEST + """) AS rn
        FROM flat)
    WHERE rn = 1)"""

ILI_HOSP_STATE_WEEK_SQL = _LATEST_BY_PLACE + """
SELECT 'US-' || i.place AS region, i.epiweek, i.wili, i.issue AS ili_issue, h.rate_overall, h.issue AS hosp_issue
FROM latest i JOIN latest h ON i.place = h.place AND i.epiweek = h.epiweek
WHERE i.endpoint = 'ili' AND h.endpoint = 'hosp' AND lower(i.place) IN (""" + _STATES + """)
"""

ILI_SEASON_PEAKS_SQL = _LATEST_BY_PLACE + """
, rows AS (
    SELECT 'US-' || place AS region,
           CASE WHEN CAST(right(CAST(epiweek AS VARCHAR), 2) AS INTEGER) >= 40
                THEN CAST(left(CAST(epiweek AS VARCHAR), 4) AS INTEGER)
                ELSE CAST(left(CAST(epiweek AS VARCHAR), 4) AS INTEGER) - 1 END AS season,
           epiweek, wili
    FROM latest WHERE endpoint = 'ili')
SELECT region, season, count(*) AS weeks,
       arg_max(epiweek, (wili, -epiweek)) FILTER (WHERE wili IS NOT NULL) AS peak_epiweek,
       max(wili) AS peak_wili
FROM rows GROUP BY 1, 2
"""

ILI_PER_100K_SQL = _LATEST_BY_PLACE + """
, pop AS (""" + STATE_POPULATION_NEWEST_PER_STATE_SQL + """)
SELECT 'US-' || l.place AS region, l.epiweek, l.num_ili, p.population,
       CASE WHEN p.population = 0 THEN NULL ELSE l.num_ili / p.population * 100000 END AS ili_per_100k
FROM latest l LEFT JOIN pop p ON p.location = 'US-' || l.place
WHERE l.endpoint = 'ili' AND lower(l.place) IN (""" + _STATES + """)
"""

EPIWEEK_WEEK_START_SQL = "WITH " + FEED_RECORDS_CTE + """
, weeks AS (SELECT DISTINCT epiweek FROM flat WHERE epiweek IS NOT NULL)
SELECT epiweek, """ + week_start_sql("epiweek") + """ AS iso_monday,
       """ + week_start_sql("epiweek", sunday=True) + """ AS sunday_start,
       CAST(yearweek(""" + week_start_sql("epiweek") + """) AS VARCHAR) AS year_week
FROM weeks
"""

ILI_ISSUE_LAG_PROFILE_SQL = "WITH " + FEED_RECORDS_CTE + """
, ili AS (SELECT *, upper(region) AS r FROM flat WHERE endpoint = 'ili'),
final AS (
    SELECT r, epiweek, wili AS final_wili FROM (
        SELECT *, row_number() OVER (PARTITION BY r, epiweek """ + _LATEST + """) AS rn FROM ili)
    WHERE rn = 1)
SELECT 'US-' || i.r AS region, i.lag, count(*) AS records,
       count(*) FILTER (WHERE i.wili IS DISTINCT FROM f.final_wili) AS revised,
       avg(abs(i.wili - f.final_wili)) AS mean_abs_change, max(abs(i.wili - f.final_wili)) AS max_abs_change
FROM ili i JOIN final f ON i.r = f.r AND i.epiweek = f.epiweek
GROUP BY 1, 2
"""

def request_gaps_sql(endpoint: str = "ili") -> str:
    """Reference SQL of ``request_gaps`` for one endpoint."""
    param, place, out = ("regions", "region", "region") if endpoint == "ili" else ("locations", "location", "location")
    return "WITH " + FEED_RECORDS_CTE + f"""
, requests AS (
    SELECT payload_id, request_url FROM payloads
    WHERE endpoint = '{endpoint}' AND http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\\s*\\{{')),
places AS (
    SELECT payload_id, lower(unnest(string_split(regexp_extract(request_url, '{param}=([^&]+)', 1), ','))) AS place,
           """ + week_start_sql("regexp_extract(request_url, 'epiweeks=([0-9]{6})-([0-9]{6})', 1)") + """ AS first_week,
           """ + week_start_sql("regexp_extract(request_url, 'epiweeks=([0-9]{6})-([0-9]{6})', 2)") + f""" AS last_week
    FROM requests),
grid AS (
    SELECT payload_id, place, CAST(yearweek(unnest(generate_series(first_week, last_week, INTERVAL 7 DAY))::DATE) AS INTEGER)
           AS epiweek
    FROM places WHERE first_week <= last_week)
SELECT g.payload_id, 'US-' || upper(g.place) AS {out}, g.epiweek
FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM flat f WHERE f.endpoint = '{endpoint}' AND f.payload_id = g.payload_id
                  AND lower(f.{place}) = g.place AND f.epiweek = g.epiweek)
"""


ILI_REQUEST_GAPS_SQL = request_gaps_sql("ili")
HOSP_REQUEST_GAPS_SQL = request_gaps_sql("hosp")

STATE_WEEK_PANEL_SQL = _LATEST_BY_PLACE + """
, ili AS (SELECT place, epiweek, wili, num_ili FROM latest WHERE endpoint = 'ili' AND lower(place) IN (""" + _STATES + """)),
hosp AS (SELECT place, epiweek, rate_overall FROM latest WHERE endpoint = 'hosp' AND lower(place) IN (""" + _STATES + """)),
pop AS (""" + STATE_POPULATION_NEWEST_PER_STATE_SQL + """),
both_feeds AS (
    SELECT coalesce(i.place, h.place) AS place, coalesce(i.epiweek, h.epiweek) AS epiweek, i.wili, i.num_ili,
           h.rate_overall, CASE WHEN i.place IS NULL THEN 'ili' WHEN h.place IS NULL THEN 'hosp' END AS missing
    FROM ili i FULL OUTER JOIN hosp h ON i.place = h.place AND i.epiweek = h.epiweek)
SELECT 'US-' || b.place AS region, b.epiweek, b.wili, b.num_ili, b.rate_overall, p.population,
       p.population * (b.rate_overall / 100) AS est_patients, b.missing
FROM both_feeds b LEFT JOIN pop p ON p.location = 'US-' || b.place
"""
