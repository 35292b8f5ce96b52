"""Publishing pipeline rows: keyed upserts, keyed tables and search-index documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import PANEL_COLUMNS, PERIOD_START, PERIOD_STOP
from ..functions.numeric import differs
from ..session import new_run_dir, work_table
from ..sinks.documents import index_documents, to_documents, write_bulk
from ..sinks.keyed import read_keyed_table, upsert_by_key, write_keyed_table
from ..sources.feeds import usable_records
from ..sources.tables import read_table
from .illness import ILI_REGION_WEEK_SQL, build_illness_rows, newest_first
from .jobs import MONTH, YEAR, country_day_panel_job, with_period
from .panel import COUNTRY_DAY_PANEL_SQL, country_day_panel, country_day_panel_sql

# The two overlapping windows of the upsert examples: a current table and a
# later rebuild that overlaps it by six months.
CURRENT_WINDOW = ("2020-06-01", "2021-12-31")
UPDATE_WINDOW = ("2021-07-01", "2022-12-31")


def keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge a rebuilt panel window into an earlier one: repeated ids take the whole new row."""
    current = country_day_panel(spark, tables_dir, *CURRENT_WINDOW)
    updates = country_day_panel(spark, tables_dir, *UPDATE_WINDOW)
    return upsert_by_key(current, updates, "id_")


def country_day_panel_diff(spark: SparkSession, tables_dir: str, old_window=CURRENT_WINDOW,
                           new_window=UPDATE_WINDOW, tolerance: float = 1e-9) -> DataFrame:
    """Panel ids whose row differs between two runs over overlapping windows.

    Both runs are built from the same tables; a difference comes from where
    each window starts (the policy fill restarts with it).  One row per id
    present in both runs with at least one differing column: the number of
    differing columns and their names, in panel order.
    """
    old = country_day_panel(spark, tables_dir, *old_window)
    new = country_day_panel(spark, tables_dir, *new_window)
    cols = [c for c in old.columns if c != "id_"]
    a = old.select("id_", *[F.col(c).alias(f"o_{c}") for c in cols])
    b = new.select("id_", *[F.col(c).alias(f"n_{c}") for c in cols])
    both = a.join(b, "id_", "inner")
    numeric = {f.name for f in old.schema.fields if f.dataType.typeName() in ("double", "long", "integer", "float")}

    def changed(c: str) -> Column:
        x, y = F.col(f"o_{c}"), F.col(f"n_{c}")
        if c in numeric:
            return differs(x, y, tolerance)
        if c == "location":
            # Averaged coordinates can end in other digits from run to run.
            parts = [[F.split_part(side, F.lit(","), F.lit(i)).cast("double") for side in (x, y)] for i in (1, 2)]
            return differs(*parts[0], tolerance) | differs(*parts[1], tolerance)
        return ~x.eqNullSafe(y)

    names = F.array_compact(F.array(*[F.when(changed(c), F.lit(c)) for c in cols]))
    return both.select("id_", names.alias("changed")).select(
        "id_", F.size("changed").cast("long").alias("columns_changed"),
        F.array_join("changed", ",").alias("changed_columns")).where(F.col("columns_changed") > 0)


def with_day(panel: DataFrame) -> DataFrame:
    """Add the ``day`` partition column (the date part of ``timestamp``)."""
    return panel.withColumn("day", F.substring("timestamp", 1, 10))


def keyed_table_write(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write one panel window to a day-partitioned table, then upsert a later window into it."""
    path = target or f"{new_run_dir(spark, 'panel-table')}/table"
    write_keyed_table(with_day(country_day_panel(spark, tables_dir, *CURRENT_WINDOW)), path, "id_", ["day"])
    write_keyed_table(with_day(country_day_panel(spark, tables_dir, *UPDATE_WINDOW)), path, "id_", ["day"])
    return read_keyed_table(spark, path, ["day"]).select(*PANEL_COLUMNS)


def country_day_panel_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily job over the whole reporting period, into a fresh panel table."""
    return country_day_panel_job(spark, tables_dir, PERIOD_START, PERIOD_STOP)


def panel_document_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the country-day panel as bulk index documents keyed by ``id_``.

    Bulk action files go to ``out_dir/bulk`` and the documents are applied
    to a keyed index table at ``out_dir/index``; applying them again leaves
    one document per id.
    """
    out_dir = out_dir or new_run_dir(spark, "panel-export")
    panel = with_period(country_day_panel(spark, tables_dir), MONTH)
    docs = work_table(to_documents(panel, drop=[MONTH], keep=[MONTH]), "panel-documents")
    write_bulk(docs, "country_day_panel", f"{out_dir}/bulk")
    index_documents(docs, f"{out_dir}/index", partition_by=[MONTH])
    return docs.select("_id", "_source")


def record_version() -> Column:
    """A document version that ranks records of an id by issue, then fetch time, then payload.

    Issue and fetch second fill the upper digits, so versions stay valid when
    later payloads are added; the last 14 bits number what is left equal.
    """
    second = F.unix_seconds(F.col("fetched_at").cast("timestamp"))
    equal = Window.partitionBy("_id", "issue", second).orderBy("fetched_at", "payload_id")
    return F.coalesce("issue", F.lit(0)).cast("long") * (1 << 45) + second * (1 << 14) + F.row_number().over(equal)


def bulk_index_write(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     index: str = "flu_a") -> DataFrame:
    """Send every illness row to the index in bulk and report actions, documents and errors.

    Each row becomes an action keyed by ``id_`` (versioned by its place in the issue order); the
    stored document of an id is its latest record under the issue order,
    whatever order the actions were written in.
    """
    out_dir = out_dir or new_run_dir(spark, f"bulk-{index}")
    records = usable_records(read_table(spark, tables_dir, "feed_payloads"), "ili")
    rows = work_table(build_illness_rows(records, keep_order=True), "illness-rows")
    order_cols = ["issue", "fetched_at", "payload_id"]
    docs = to_documents(with_period(rows, YEAR), drop=[*order_cols, YEAR], keep=[*order_cols, YEAR])
    write_bulk(docs, index, f"{out_dir}/bulk", version=record_version())
    index_documents(docs, f"{out_dir}/index", order=newest_first(), partition_by=[YEAR])
    stored = read_keyed_table(spark, f"{out_dir}/index")
    counts = (rows.select(F.lit(1).alias("_action"), F.col("id_").alias("_id"), F.lit(0).alias("_doc"))
              .unionByName(stored.select(F.lit(0).alias("_action"), "_id", F.lit(1).alias("_doc"))))
    report = counts.agg(
        F.sum("_action").cast("long").alias("actions"),
        F.countDistinct(F.when(F.col("_action") == 1, F.col("_id"))).alias("_ids"),
        F.sum("_doc").cast("long").alias("documents"),
    )
    return report.select(F.lit(index).alias("index"), "actions", "documents",
                         F.abs(F.col("_ids") - F.col("documents")).cast("long").alias("errors"))


# Reference SQL (DuckDB) for the results above, over tables registered as
# views under their own names.  Used by the tests as an independent check.

KEYED_UPSERT_SQL = (
    "WITH current_rows AS (" + country_day_panel_sql(*CURRENT_WINDOW) + "), updates AS ("
    + country_day_panel_sql(*UPDATE_WINDOW) + """)
SELECT * FROM current_rows WHERE id_ NOT IN (SELECT id_ FROM updates)
UNION ALL
SELECT * FROM updates
""")

KEYED_TABLE_WRITE_SQL = KEYED_UPSERT_SQL

COUNTRY_DAY_PANEL_JOB_SQL = COUNTRY_DAY_PANEL_SQL

PANEL_DOCUMENT_EXPORT_IDS_SQL = "SELECT id_ AS _id FROM (" + COUNTRY_DAY_PANEL_SQL + ")"

BULK_INDEX_WRITE_SQL = "WITH rows AS (" + ILI_REGION_WEEK_SQL + """)
SELECT 'flu_a' AS index, count(*) AS actions, count(DISTINCT id_) AS documents, 0::BIGINT AS errors FROM rows
"""

def _panel_diff_sql() -> str:
    cols = [c for c in PANEL_COLUMNS if c != "id_"]
    text = {"country_code", "timestamp", "location"}

    def differs(c):
        if c == "location":
            parts = [[f"split_part({side}.location, ',', {i})::DOUBLE" for side in "on"] for i in (1, 2)]
            return " OR ".join(f"({a} <> {b} AND abs({a} - {b}) > 1e-9 * greatest(abs({a}), abs({b})))" for a, b in parts)
        if c in text:
            return f"o.{c} IS DISTINCT FROM n.{c}"
        return (f"((o.{c} IS NULL) <> (n.{c} IS NULL) OR coalesce(abs(o.{c} - n.{c}) > 1e-9 * greatest(abs(o.{c}), abs(n.{c})), false))")

    changed = "list_filter([" + ", ".join(f"CASE WHEN {differs(c)} THEN '{c}' END" for c in cols) + "], lambda x: x IS NOT NULL)"
    return ("WITH o AS (" + country_day_panel_sql(*CURRENT_WINDOW) + "), n AS (" + country_day_panel_sql(*UPDATE_WINDOW)
            + "), d AS (SELECT o.id_, " + changed + """ AS changed FROM o JOIN n ON o.id_ = n.id_)
SELECT id_, len(changed)::BIGINT AS columns_changed, array_to_string(changed, ',') AS changed_columns
FROM d WHERE len(changed) > 0
""")


COUNTRY_DAY_PANEL_DIFF_SQL = _panel_diff_sql()
