"""Country-day totals that a stream publishes once, when their report date closes.

Lines keep landing after their report date, and some land again with revised
counts.  A report date stays open for a number of days.  Until then the
state store keeps the newest copy of each of its lines; when it closes, the
totals are published and the state is dropped.  Lines that land later go to a side
table instead of revising what readers may have used already.

Lines are grouped by their report date, and the watermark stays behind the
newest landing by the days a date stays open.  As report dates alone would not
move it so, every row also brings an entry that holds nothing but the day it
landed; these few entries are left out of the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..catalog import CASE_COUNTS
from ..plans.cases import build_country_day_cases
from ..plans.reports import LINE_KEY, with_report_date

DAYS_OPEN = 8
CLOSED_COLUMNS = ("country_code", "report_date", *CASE_COUNTS, "lines")
LINE_CONTENT = ("country_region", *CASE_COUNTS, "lat", "long_")


def landed_in_time(days_open: int = DAYS_OPEN) -> Column:
    """Whether a line landed before its report date closed, ``days_open`` days after the date's midnight."""
    return F.col("landed_at") < F.date_add("report_date", days_open).cast("timestamp_ntz")


def closed_lines(lines: DataFrame, days_open: int = DAYS_OPEN) -> DataFrame:
    """The newest copy of each line of a report date, once the date has closed; no line lands before its date begins.

    Rows without a line tell that a landing day is over.
    """
    dated = with_report_date(lines)
    line = F.struct(F.col("report_date").cast("timestamp").alias("event_time"), *LINE_KEY, "landed_at", F.struct(*LINE_CONTENT).alias("content"))
    landing_day = F.named_struct(F.lit("event_time"), F.date_trunc("day", F.col("landed_at").cast("timestamp")))
    entries = dated.select(landed_in_time(days_open).alias("in_time"), line.alias("line"), landing_day.alias("clock"))
    both = entries.select(F.explode(F.array_compact(F.array(
        F.when(F.col("in_time"), F.col("line")),
        F.struct("clock.event_time", *[F.lit(None).cast(dated.schema[c].dataType).alias(c) for c in (*LINE_KEY, "landed_at")],
                 F.when(F.lit(False), F.col("line.content")).alias("content"))))).alias("entry")).select("entry.*")
    newest = (both.withWatermark("event_time", f"{days_open} days").groupBy("event_time", *LINE_KEY)
              .agg(F.max_by("content", "landed_at").alias("newest")))
    return newest.select(F.to_date("event_time").alias("report_date"), "newest.*")


def publish_closed_days(lines: DataFrame, lookup: DataFrame, published: str, checkpoint: str, days_open: int = DAYS_OPEN) -> StreamingQuery:
    """Publish each country-day below ``published`` when its report date closes; processes what has landed and stops.

    All lines of a date are released in one batch, and a batch that is
    repeated after a failure replaces its own folder, so no row comes twice.
    Lines must arrive in the order of their landing times.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        # Rows without a line name no country, so they drop out here.  Dates often close in a batch without new
        # input, which looks empty to the planner: without the hint it would broadcast the lines, not the lookup.
        totals = build_country_day_cases(batch, F.broadcast(lookup)).select(*CLOSED_COLUMNS)
        totals.write.mode("overwrite").parquet(f"{published}/batch={batch_id}")

    return (closed_lines(lines, days_open).writeStream.outputMode("append").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def set_late_lines_aside(lines: DataFrame, late: str, checkpoint: str, days_open: int = DAYS_OPEN) -> StreamingQuery:
    """Write lines that landed after their report date closed to ``late``, exact repeats once.

    Repeats share their landing time, so the state only spans a day of it.
    """
    columns = lines.columns
    timed = lines.withColumn("landing_time", F.col("landed_at").cast("timestamp")).withWatermark("landing_time", "1 day")
    kept = with_report_date(timed).where(~landed_in_time(days_open)).dropDuplicates(["landing_time", *columns])
    return (kept.select(*columns).writeStream.format("parquet").option("path", late)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_closed_days(spark: SparkSession, published: str) -> DataFrame:
    """The country-days published so far."""
    return spark.read.parquet(published).select(*CLOSED_COLUMNS)
