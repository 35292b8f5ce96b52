"""Country and state population dimensions.

The panel job takes a country's population from the *last line* of the
population file for that code, whatever its year; the weekly job takes the
last 51 state-total rows by year.  Both rules are kept as they are, and each
has a corrected alternative that picks the newest year per place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import STATE_CODES
from ..functions.text import subdivision_code
from ..operators.cleaning import filter_equals, filter_in_ignore_case
from ..operators.ordered import last_k, latest_per_key
from ..sources.tables import read_table


def _allow_listed(pop: DataFrame, lookup: DataFrame) -> DataFrame:
    codes = lookup.select(F.col("code").alias("country_code")).distinct()
    return pop.join(codes, "country_code", "left_semi")


def build_country_population_last(pop: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per allow-listed code, ``value`` on its greatest ``line_no``."""
    kept = _allow_listed(pop, lookup)
    return kept.groupBy("country_code").agg(F.max_by("value", "line_no").alias("population"))


def build_country_population_newest(pop: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per allow-listed code, the newest year and its value (last line of that year)."""
    newest = latest_per_key(_allow_listed(pop, lookup), ["country_code"],
                            [F.col("year").desc(), F.col("line_no").desc()])
    return newest.select("country_code", "year", F.col("value").alias("population"))


def country_population_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per allow-listed country from the last file line of its code."""
    return build_country_population_last(read_table(spark, tables_dir, "country_population"),
                                         read_table(spark, tables_dir, "country_lookup"))


def country_population_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per allow-listed country from its newest year."""
    return build_country_population_newest(read_table(spark, tables_dir, "country_population"),
                                           read_table(spark, tables_dir, "country_lookup"))


def state_totals(pop: DataFrame, states=STATE_CODES) -> DataFrame:
    """State-total rows of allow-listed states (codes compared ignoring case)."""
    return filter_equals(filter_in_ignore_case(pop, "state_region", states), "ages", "total")


def build_state_population_latest(pop: DataFrame, states=STATE_CODES) -> DataFrame:
    """The last ``len(states)`` state-total rows by year (ties by line), prefixed ``US-``.

    A state can appear twice or not at all; that is the rule as the weekly
    job applies it.
    """
    top = last_k(state_totals(pop, states), ["year"], len(states), tiebreak=["line_no"])
    return top.select("line_no", subdivision_code("state_region").alias("location"),
                      F.col("population").cast("double").alias("population"))


def build_state_population_newest(pop: DataFrame, states=STATE_CODES) -> DataFrame:
    """One row per state from its newest state-total row."""
    rows = state_totals(pop, states).withColumn("_code", F.upper("state_region"))
    newest = latest_per_key(rows, ["_code"], [F.col("year").desc(), F.col("line_no").desc()])
    return newest.select(subdivision_code("_code").alias("location"), "year",
                         F.col("population").cast("double").alias("population"))


def state_population_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State populations as the weekly job takes them (global last 51 by year)."""
    return build_state_population_latest(read_table(spark, tables_dir, "state_population"))


def state_population_newest_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State populations, one per state, from each state's newest total row."""
    return build_state_population_newest(read_table(spark, tables_dir, "state_population"))


# Reference SQL (DuckDB) for the results above, over tables registered as
# views under their own names.  Used by the tests as an independent check.

_STATES_SQL = ", ".join(f"'{s}'" for s in STATE_CODES)

COUNTRY_POPULATION_LAST_SQL = """
SELECT country_code, arg_max(value, line_no) AS population
FROM country_population WHERE country_code IN (SELECT code FROM country_lookup)
GROUP BY 1
"""

COUNTRY_POPULATION_NEWEST_SQL = """
SELECT country_code, year, value AS population FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY year DESC, line_no DESC) AS rn
    FROM country_population WHERE country_code IN (SELECT code FROM country_lookup))
WHERE rn = 1
"""

STATE_POPULATION_LATEST_SQL = """
SELECT line_no, 'US-' || state_region AS location, population::DOUBLE AS population
FROM state_population
WHERE lower(state_region) IN (""" + _STATES_SQL + """) AND ages = 'total'
ORDER BY year DESC, line_no DESC LIMIT """ + str(len(STATE_CODES)) + """
"""

STATE_POPULATION_NEWEST_PER_STATE_SQL = """
SELECT 'US-' || code AS location, year, population::DOUBLE AS population FROM (
    SELECT upper(state_region) AS code, year, population,
           row_number() OVER (PARTITION BY upper(state_region) ORDER BY year DESC, line_no DESC) AS rn
    FROM state_population
    WHERE lower(state_region) IN (""" + _STATES_SQL + """) AND ages = 'total')
WHERE rn = 1
"""
