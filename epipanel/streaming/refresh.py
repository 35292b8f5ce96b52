"""Keep keyed tables current while inputs keep landing (Structured Streaming).

Every stream here reads landed files with the file source and handles each
micro-batch with ``foreachBatch``:

1. The batch's rows are appended to a landing table, partitioned by the
   month they belong to and by batch id.  Rewriting a batch's partitions
   is idempotent, so a batch replayed after a failure lands once.
2. The periods the batch touched are recomputed from *all* landed rows of
   those periods (partition pruning keeps the scan to the touched months), so
   late lines and revisions change their period exactly as a batch run
   over the full input would.
3. The recomputed rows are upserted into the target by id.

The streaming checkpoint records which files were processed; together with
the idempotent steps above, stopping and restarting a stream loses and
double-counts nothing.  The target and landing folders are the only state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..catalog import PANEL_COLUMNS, PERIOD_START, PERIOD_STOP
from ..functions.calendar import report_date_from_file_name
from ..plans.cases import build_country_day_cases
from ..plans.illness import ILI_COLUMNS, build_hosp_rows, build_illness_rows, newest_first
from ..plans.jobs import ESTIMATE_TABLE_COLUMNS, ILI_TABLE_COLUMNS, MONTH, YEAR, estimate_order, with_period
from ..plans.panel import build_country_day_panel
from ..plans.patients import build_patient_estimates
from ..plans.policy import build_country_day_policy
from ..plans.population import build_country_population_last, build_state_population_latest
from ..plans.reports import current_lines
from ..sinks.keyed import read_keyed_table, table_exists, write_keyed_table
from ..sinks.quarantine import write_quarantine
from ..sources.feeds import PAYLOAD_TYPE, distinct_payloads, feed_record_rows, parse_payloads, unwrap_records
from ..sources.tables import read_table

STATE_POPULATION_TYPE = "line_no bigint, state_region string, ages string, year bigint, population double"

BatchHandler = Callable[[DataFrame, int], None]


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(folder))


def run_stream(stream: DataFrame, handle_batch: BatchHandler, checkpoint: str,
               processing_time: str | None = None) -> StreamingQuery:
    """Start ``foreachBatch`` processing with a checkpoint.

    Without ``processing_time`` the stream processes what has landed and
    stops (``availableNow``); with it, it keeps polling at that interval.
    """
    writer = stream.writeStream.foreachBatch(handle_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def land_batch(batch: DataFrame, folder: str, period_cols: list[str], batch_id: int) -> None:
    """Write a micro-batch below ``folder``, replacing any earlier write of the same batch."""
    (batch.withColumn("_batch", F.lit(int(batch_id)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*period_cols, "_batch").parquet(folder))


def landed_for(spark: SparkSession, folder: str, touched: DataFrame, keys: list[str],
               partition_col: str, periods: list | None = None) -> DataFrame:
    """All landed rows whose ``keys`` occur in ``touched``, without the batch column.

    Landing folders are partitioned by a coarse period (``partition_col``);
    the periods of the touched keys are listed first, so the scan only opens
    those partitions, and a semi join then keeps the touched keys.
    ``touched`` holds the distinct keys of one micro-batch, a set bounded by
    the calendar (or the batch's file count), so it is broadcast.
    """
    if periods is None:
        periods = [r[0] for r in touched.select(partition_col).distinct().collect()]
    landed = spark.read.parquet(folder).withColumn(partition_col, F.col(partition_col).cast("string"))
    landed = landed.where(F.col(partition_col).isin(periods))
    return landed.join(F.broadcast(touched.select(*keys).distinct()), keys, "left_semi").drop("_batch")


def report_month(file_name: str = "file_name") -> Column:
    """``YYYY-MM`` of a daily report file named ``MM-DD-YYYY.csv``."""
    return F.concat(F.substring(file_name, 7, 4), F.lit("-"), F.substring(file_name, 1, 2))


# Country-day panel -----------------------------------------------------------

def panel_batch_handler(spark: SparkSession, tables_dir: str, work_dir: str, target: str,
                        start: str = PERIOD_START, stop: str = PERIOD_STOP) -> BatchHandler:
    """Handler that keeps the country-day panel at ``target`` current as report lines land.

    The static inputs (policy means and population) are computed once and
    written to ``work_dir``, so every batch reads them as plain tables.
    """
    lookup = read_table(spark, tables_dir, "country_lookup")
    policy_dir, pop_dir = f"{work_dir}/policy", f"{work_dir}/population"
    if not table_exists(spark, policy_dir):
        build_country_day_policy(read_table(spark, tables_dir, "policy_records"), lookup, start, stop) \
            .write.parquet(policy_dir)
    if not table_exists(spark, pop_dir):
        build_country_population_last(read_table(spark, tables_dir, "country_population"), lookup) \
            .write.parquet(pop_dir)
    landed_dir = f"{work_dir}/landed"
    lo, hi = F.lit(start).cast("date"), F.lit(stop).cast("date")

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch.withColumn("report_month", report_month()), landed_dir, ["report_month"], batch_id)
        touched = (batch.select("file_name").distinct()
                   .withColumn("report_month", report_month())
                   .where(report_date_from_file_name("file_name").between(lo, hi)))
        months = [r[0] for r in touched.select("report_month").distinct().collect()]
        if not months:
            return
        landed = landed_for(spark, landed_dir, touched, ["file_name"], "report_month", months).drop("report_month")
        cases = build_country_day_cases(current_lines(landed), lookup)
        panel = build_country_day_panel(cases, spark.read.parquet(policy_dir), spark.read.parquet(pop_dir))
        write_keyed_table(with_period(panel, MONTH), target, "id_", [MONTH])

    return handle


def read_panel(spark: SparkSession, target: str) -> DataFrame:
    """The panel rows kept by a panel stream."""
    return read_keyed_table(spark, target, [MONTH]).select(*PANEL_COLUMNS)


# Weekly feeds ----------------------------------------------------------------

FETCHED_DAY = "fetched_day"


def _no_records(spark: SparkSession) -> DataFrame:
    """The record columns without any row."""
    payloads = spark.createDataFrame([], PAYLOAD_TYPE)
    return unwrap_records(parse_payloads(payloads))


def _kept_rows(spark: SparkSession, target: str, partition: str, empty: DataFrame) -> DataFrame:
    """The rows a stream has written, or ``empty`` while no usable record has arrived."""
    return read_keyed_table(spark, target, [partition]) if table_exists(spark, target) else empty


def _parsed_batch(batch: DataFrame, quarantine_dir: str, batch_id: int) -> DataFrame:
    parsed = parse_payloads(distinct_payloads(batch))
    bad = parsed.where(F.col("status").isin("http_error", "malformed")).drop("records", "record_count")
    write_quarantine(bad, f"{quarantine_dir}/batch={batch_id}", replay=True)
    return parsed


def illness_batch_handler(spark: SparkSession, work_dir: str, target: str) -> BatchHandler:
    """Handler that keeps the illness table current as payloads land.

    Stored rows keep their ordering fields, and a stored row only gives way
    to a record with a higher issue (then later fetch, higher payload id),
    so arrival order never matters.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = unwrap_records(_parsed_batch(batch, f"{work_dir}/quarantine", batch_id))
        rows = with_period(build_illness_rows(records, keep_order=True), YEAR)
        write_keyed_table(rows, target, "id_", [YEAR], order=newest_first(), keep_best=True)

    return handle


def read_illness(spark: SparkSession, target: str) -> DataFrame:
    """The illness rows kept by an illness stream."""
    return _kept_rows(spark, target, YEAR, build_illness_rows(_no_records(spark))).select(*ILI_TABLE_COLUMNS)


def record_batch_handler(spark: SparkSession, work_dir: str, target: str) -> BatchHandler:
    """Handler that unwraps landing payloads into one row per record, each payload once."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = feed_record_rows(unwrap_records(_parsed_batch(batch, f"{work_dir}/quarantine", batch_id)))
        # Copies of a payload share its fetch time, so a batch rewrites only the days it brings.
        write_keyed_table(records.withColumn(FETCHED_DAY, F.to_date("fetched_at")), target,
                          ["payload_id", "position"], [FETCHED_DAY])

    return handle


def read_records(spark: SparkSession, target: str) -> DataFrame:
    """The record rows kept by a record stream."""
    cols = ["payload_id", "endpoint", "fetched_at", "position", "place", "epiweek", "issue", "lag", "release_date"]
    return _kept_rows(spark, target, FETCHED_DAY, feed_record_rows(_no_records(spark))).select(*cols)


def patient_batch_handler(spark: SparkSession, tables_dir: str, work_dir: str, target: str) -> BatchHandler:
    """Handler that keeps patient estimates current as rate payloads land.

    Rate rows are upserted by id under the estimate order.  The zero-filled
    row (id ``'0'``) depends on which population locations have *no* rate
    at all, a set that only shrinks, so it is recomputed from every landed
    rate location after each batch and kept in its own one-row table;
    ``read_patient_estimates`` combines the two.
    """
    pop_dir = f"{work_dir}/population"
    if not table_exists(spark, pop_dir):
        build_state_population_latest(read_table(spark, tables_dir, "state_population")) \
            .write.parquet(pop_dir)
    places_dir, zero_dir = f"{work_dir}/rate_places", f"{work_dir}/zero_row"

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = unwrap_records(_parsed_batch(batch, f"{work_dir}/quarantine", batch_id))
        rates = build_hosp_rows(records, keep_order=True)
        pop = spark.read.parquet(pop_dir)
        estimates = build_patient_estimates(rates, pop, matched_only=True)
        keyed = with_period(estimates.where(F.col("id_") != "0"), YEAR)
        write_keyed_table(keyed, target, "id_", [YEAR], order=estimate_order(), keep_best=True)
        # Candidates for the single zero id: rate rows that carry it, and
        # population rows whose location no landed rate has matched yet.
        zero_rates = estimates.where(F.col("id_") == "0")
        zero_rates.write.mode("overwrite").parquet(f"{work_dir}/zero_rates/batch={batch_id}")
        rates.select("location").distinct().write.mode("overwrite").parquet(f"{places_dir}/batch={batch_id}")
        seen = spark.read.parquet(places_dir).select("location").distinct()
        if seen.isEmpty():
            return  # without any rate there are no estimates, zero-filled or not
        unmatched_pop = pop.join(seen, "location", "left_anti")
        from_pop = build_patient_estimates(rates.limit(0), unmatched_pop)
        earlier = spark.read.parquet(f"{work_dir}/zero_rates").drop("batch")
        candidates = from_pop.select(*earlier.columns).unionByName(earlier)
        candidates.orderBy(*estimate_order()).limit(1).write.mode("overwrite").parquet(zero_dir)

    return handle


def read_patient_estimates(spark: SparkSession, target: str, work_dir: str) -> DataFrame:
    """The estimate rows kept by a patient stream, including the zero-filled row."""
    pop = build_state_population_latest(spark.createDataFrame([], STATE_POPULATION_TYPE))
    none = build_patient_estimates(build_hosp_rows(_no_records(spark)), pop)
    rows = _kept_rows(spark, target, YEAR, none).select(*ESTIMATE_TABLE_COLUMNS)
    zero_dir = f"{work_dir}/zero_row"
    if table_exists(spark, zero_dir):
        rows = rows.unionByName(spark.read.parquet(zero_dir).select(*ESTIMATE_TABLE_COLUMNS))
    return rows


# Landing monitor -------------------------------------------------------------

def landing_counts_handler(spark: SparkSession, work_dir: str, target: str) -> BatchHandler:
    """Handler that keeps per-file stored rows, distinct lines and latest landing current."""
    landed_dir = f"{work_dir}/landed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("file_name", "line_no", "landed_at").withColumn("month", report_month())
        land_batch(rows, landed_dir, ["month"], batch_id)
        touched = rows.select("file_name", "month").distinct()
        landed = landed_for(spark, landed_dir, touched, ["file_name"], "month")
        counts = landed.groupBy("file_name", "month").agg(
            F.count(F.lit(1)).alias("stored_rows"),
            F.countDistinct("line_no").alias("lines"),
            F.max("landed_at").alias("last_landed_at"),
        )
        write_keyed_table(counts, target, "file_name", ["month"])

    return handle


def read_landing_counts(spark: SparkSession, target: str) -> DataFrame:
    """The per-file landing counts kept by a landing monitor."""
    return read_keyed_table(spark, target, ["month"]).select("file_name", "stored_rows", "lines", "last_landed_at")


__all__ = [
    "ILI_COLUMNS",
    "file_stream",
    "illness_batch_handler",
    "land_batch",
    "landed_for",
    "landing_counts_handler",
    "panel_batch_handler",
    "patient_batch_handler",
    "read_illness",
    "read_landing_counts",
    "read_panel",
    "read_patient_estimates",
    "read_records",
    "record_batch_handler",
    "run_stream",
]
