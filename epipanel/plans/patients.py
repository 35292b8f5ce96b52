"""Patient estimates: hospitalisation rates times state population.

Rate rows (one per record, revisions included) are joined to the state
populations the weekly job uses, exactly and case-sensitively on the
prefixed location.  The weekly job's join is a full outer join followed by
a zero fill, so population rows without rates all collapse into the id
``'0'``; ``patient_estimates_matched`` is the corrected option that keeps
only rate rows.

A full outer join cannot broadcast and would put a hot location in one
task, so it is planned as a left join of rates to the (broadcast) population plus
the population rows no rate matched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import rate_to_count
from ..operators.cleaning import fill_missing
from ..sources.feeds import usable_records
from ..sources.tables import read_table
from .illness import HOSP_LOCATION_WEEK_SQL, build_hosp_rows
from .population import STATE_POPULATION_LATEST_SQL, build_state_population_latest


def _population_side(pop: DataFrame) -> DataFrame:
    return pop.select(F.col("line_no").alias("pop_line_no"), "location", "population")


def build_patient_estimates(rates: DataFrame, pop: DataFrame, matched_only: bool = False) -> DataFrame:
    """Join rate rows to populations, zero-fill, and add ``num_patients``.

    ``rates`` are hospitalisation rows (extra ordering columns pass through);
    ``pop`` is the state population table with ``line_no``, ``location``
    and ``population``.  Every null number becomes 0 and every null text
    ``'0'``; ``num_patients = population * (rate_overall / 100)``.
    """
    people = _population_side(pop)
    joined = rates.join(people, "location", "left")
    if not matched_only:
        rate_places = rates.select("location").distinct()
        unmatched = people.join(rate_places, "location", "left_anti")
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    filled = fill_missing(joined, 0)
    return filled.withColumn("num_patients", rate_to_count("population", "rate_overall"))


def _inputs(spark: SparkSession, tables_dir: str, keep_order: bool = False):
    rates = build_hosp_rows(usable_records(read_table(spark, tables_dir, "feed_payloads"), "hosp"), keep_order=keep_order)
    pop = build_state_population_latest(read_table(spark, tables_dir, "state_population"))
    return rates, pop


OUTPUT_COLUMNS = ("payload_id", "location", "epiweek", "lag", "rate_age_0", "rate_age_1", "rate_age_2",
                  "rate_age_3", "rate_age_4", "rate_overall", "timestamp", "id_", "population",
                  "num_patients", "pop_line_no")


def patient_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full join of rate rows and state populations as the weekly job does it."""
    rates, pop = _inputs(spark, tables_dir)
    return build_patient_estimates(rates, pop).select(*OUTPUT_COLUMNS)


def patient_estimates_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient estimates for rate rows only; no zero-id population rows."""
    rates, pop = _inputs(spark, tables_dir)
    return build_patient_estimates(rates, pop, matched_only=True).select(*OUTPUT_COLUMNS)


# Reference SQL (DuckDB) for the results above, over tables registered as
# views under their own names.  Used by the tests as an independent check.

def _estimates_sql(join: str) -> str:
    keep = "h.location" if join == "LEFT" else "coalesce(h.location, p.location)"
    return ("WITH hosp AS (" + HOSP_LOCATION_WEEK_SQL + "), pop AS (" + STATE_POPULATION_LATEST_SQL + """),
joined AS (
    SELECT coalesce(h.payload_id, 0) AS payload_id, coalesce(""" + keep + """, '0') AS location,
           coalesce(h.epiweek, 0) AS epiweek, coalesce(h.lag, 0) AS lag,
           coalesce(h.rate_age_0, 0) AS rate_age_0, coalesce(h.rate_age_1, 0) AS rate_age_1,
           coalesce(h.rate_age_2, 0) AS rate_age_2, coalesce(h.rate_age_3, 0) AS rate_age_3,
           coalesce(h.rate_age_4, 0) AS rate_age_4, coalesce(h.rate_overall, 0) AS rate_overall,
           coalesce(h.timestamp, '0') AS timestamp, coalesce(h.id_, '0') AS id_,
           coalesce(p.population, 0) AS population, coalesce(p.line_no, 0) AS pop_line_no
    FROM hosp h """ + join + """ JOIN pop p ON h.location = p.location)
SELECT payload_id, location, epiweek, lag, rate_age_0, rate_age_1, rate_age_2, rate_age_3, rate_age_4,
       rate_overall, timestamp, id_, population, population * (rate_overall / 100) AS num_patients, pop_line_no
FROM joined
""")


PATIENT_ESTIMATES_SQL = _estimates_sql("FULL OUTER")
PATIENT_ESTIMATES_MATCHED_SQL = _estimates_sql("LEFT")


def hosp_location_case_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate locations that match a state population only when case is ignored.

    The weekly join compares locations exactly, so a rate row sent as
    ``ny`` (``US-ny``) finds no population and its estimate becomes 0.  Per
    such location: its rate rows, the population location it would match,
    that population (from its latest line) and the patients its rows would
    have been estimated at.
    """
    rates, pop = _inputs(spark, tables_dir)
    exact = pop.select("location").distinct()
    unmatched = rates.join(exact, "location", "left_anti")
    per_location = unmatched.groupBy("location").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.col("rate_overall"), F.lit(0.0))).alias("_rate_sum"))
    folded = pop.withColumn("_folded", F.upper("location")).groupBy("_folded").agg(
        F.max_by("location", "line_no").alias("population_location"),
        F.max_by("population", "line_no").alias("population"))
    joined = per_location.withColumn("_folded", F.upper("location")).join(folded, "_folded", "inner")
    return joined.select(
        "location", "records", "population_location", "population",
        rate_to_count(F.coalesce(F.col("population"), F.lit(0.0)), F.col("_rate_sum")).alias("lost_num_patients"))


HOSP_LOCATION_CASE_MISMATCH_SQL = ("WITH hosp AS (" + HOSP_LOCATION_WEEK_SQL + "), pop AS ("
                                   + STATE_POPULATION_LATEST_SQL + """),
per_location AS (
    SELECT location, count(*) AS records, sum(coalesce(rate_overall, 0)) AS rate_sum
    FROM hosp WHERE location NOT IN (SELECT location FROM pop) GROUP BY 1),
folded AS (
    SELECT upper(location) AS f, arg_max(location, line_no) AS population_location,
           arg_max(population, line_no) AS population
    FROM pop GROUP BY 1)
SELECT p.location, p.records, f.population_location, f.population,
       coalesce(f.population, 0) * (p.rate_sum / 100) AS lost_num_patients
FROM per_location p JOIN folded f ON upper(p.location) = f.f
""")
