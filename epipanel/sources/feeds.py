"""Weekly feed payloads: requests, fetching, validation and record unwrapping.

The weekly feed service answers a request for some regions and a range of
epidemiological weeks with a JSON envelope ``{"result", "epidata": [...],
"message"}``.  Responses are landed as stored rows (one per fetch) and parsed
here on the executors: each body is parsed once to a variant, which holds
whatever JSON came, and the records are read from it.  An element of an
unexpected kind costs only itself.
"""

from __future__ import annotations

import datetime as _dt
import http.client
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..catalog import STATE_CODES
from ..functions.calendar import week_range

# Functions of this module run inside Python tasks; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Fields a record of either endpoint may carry, with the types they are read as.
RECORD_FIELDS = (
    ("release_date", "string"),
    ("region", "string"),
    ("location", "string"),
    ("issue", "int"),
    ("epiweek", "int"),
    ("lag", "int"),
    ("num_ili", "bigint"),
    ("num_patients", "bigint"),
    ("num_providers", "bigint"),
    ("wili", "double"),
    ("ili", "double"),
    ("rate_age_0", "double"),
    ("rate_age_1", "double"),
    ("rate_age_2", "double"),
    ("rate_age_3", "double"),
    ("rate_age_4", "double"),
    ("rate_overall", "double"),
)

ILI_FIELDS = ("epiweek", "lag", "num_ili", "num_patients", "num_providers", "wili", "ili")
HOSP_FIELDS = ("epiweek", "lag", "rate_age_0", "rate_age_1", "rate_age_2", "rate_age_3", "rate_age_4", "rate_overall")

PAYLOAD_TYPE = ("payload_id bigint, endpoint string, request_url string, fetched_at timestamp_ntz, "
                "http_status int, body string")


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Each stored payload once (rows sharing a payload id are copies)."""
    return payloads.dropDuplicates(["payload_id"])


def parsed_body() -> Column:
    """The body as a variant inside an object, where text after the body is a syntax error; null if it is no JSON."""
    return F.try_parse_json(F.concat(F.lit('{"body":'), F.col("body"), F.lit("}")))


def payload_status(http_status: Column, document: Column, elements: Column) -> Column:
    """``http_error``, ``malformed``, ``empty`` or ``ok`` for a stored payload.

    ``document`` is the parsed body, and ``elements`` its epidata array, null
    when that is absent or no array.
    """
    is_object = F.try_variant_get(document, "$.body", "map<string,variant>").isNotNull()
    epidata = F.try_variant_get(document, "$.body.epidata", "variant")
    return (
        F.when(http_status != 200, F.lit("http_error"))
        .when(~is_object | (elements.isNull() & epidata.isNotNull() & ~F.is_variant_null(epidata)), F.lit("malformed"))
        .when(elements.isNull() | (F.size(elements) == 0), F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def open_records(payloads: DataFrame) -> DataFrame:
    """One row per epidata element of the payloads, with every field it carries.

    ``record`` maps field names to their text; it is null for an element that
    is no object, whose JSON text is in ``odd_element``.  ``status`` is that of
    the payload; one without elements gives a row with a null ``position``.
    """
    parsed = payloads.withColumn("_document", parsed_body())
    elements = F.try_variant_get("_document", "$.body.epidata", "array<variant>")
    parsed = parsed.withColumn("_elements", elements).withColumn("status", payload_status(F.col("http_status"), F.col("_document"), F.col("_elements")))
    rows = parsed.select("payload_id", "endpoint", "fetched_at", "status",
                         F.posexplode_outer(F.when(F.col("status") == "ok", F.col("_elements"))).alias("position", "_element"))
    record = F.try_variant_get("_element", "$", "map<string,string>")
    return rows.withColumn("record", record).withColumn(
        "odd_element", F.when(F.col("position").isNotNull() & F.col("record").isNull(), F.coalesce(F.to_json("_element"), F.lit("null")))).drop("_element")


def served_fields(records: DataFrame) -> tuple[tuple[str, str], ...]:
    """The fields that the records of ``open_records`` carry, with their types.

    Known fields have the types of ``RECORD_FIELDS``; a new one is a whole
    number or a number if all its values are, else text.
    """
    fields = records.select(F.explode("record").alias("name", "value"))
    known = F.col("value").isNotNull()
    kinds = fields.groupBy("name").agg(*[
        F.coalesce(F.every(F.when(known, F.col("value").try_cast(kind).isNotNull())), F.lit(False)).alias(kind)
        for kind in ("bigint", "double")])
    served = {row["name"]: "bigint" if row["bigint"] else "double" if row["double"] else "string"
              for row in kinds.orderBy("name").collect()}  # one row for each field name
    known_types = dict(RECORD_FIELDS)
    return (*[(name, kind) for name, kind in RECORD_FIELDS if name in served],
            *[(name, kind) for name, kind in served.items() if name not in known_types])


def typed_records(records: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """The records of ``open_records`` with some fields as typed columns; elements that are no objects are left out."""
    values = [record_value(F.col("record")[name], kind).alias(name) for name, kind in fields]
    return records.where("record is not null").select("payload_id", "endpoint", "fetched_at", "position", *values)


def record_value(text: Column, type_name: str) -> Column:
    """A record field as its type; ``12.0`` is the whole number 12, and text that is no such value is null."""
    if type_name == "string":
        return text
    number = text.try_cast("double")
    if type_name == "double":
        return number
    whole = F.when(number == F.floor(number), number.try_cast(type_name))
    return F.coalesce(text.try_cast(type_name), whole)


def parse_payloads(payloads: DataFrame, fields: Sequence[tuple[str, str]] = RECORD_FIELDS) -> DataFrame:
    """Classify payloads and extract their record arrays in one JSON pass.

    Adds ``status`` (see ``payload_status``), ``records`` (the epidata array
    for ``ok`` payloads, else null) and ``record_count``, its length.  Fields
    are read as text, and an element that is no object is null.  Strict JSON
    counts: HTML error pages, bodies cut short, single quotes and field names
    that repeat are malformed.
    """
    record = ",".join(f"`{name}`:string" for name, _ in fields)
    parsed = payloads.withColumn("_document", parsed_body())
    parsed = parsed.withColumn("_records", F.try_variant_get("_document", "$.body.epidata", f"array<struct<{record}>>"))
    out = parsed.withColumn("status", payload_status(F.col("http_status"), F.col("_document"), F.col("_records")))
    ok = F.col("status") == "ok"
    return out.select(
        *payloads.columns,
        "status",
        F.when(ok, F.col("_records")).alias("records"),
        F.when(ok, F.size("_records")).otherwise(F.lit(0)).cast("long").alias("record_count"),
    )


def unwrap_records(parsed: DataFrame, fields: Sequence[tuple[str, str]] = RECORD_FIELDS, odd_elements: bool = False) -> DataFrame:
    """One row per record of each usable payload's epidata array.

    Keeps the payload's id, endpoint and fetch time and adds ``position``,
    the 0-based index in the array; record fields become top-level columns.
    Elements that are no objects are left out, or have null fields with
    ``odd_elements``.  The outer explode keeps Spark from filtering on the
    parsed array, which would parse every body again.
    """
    exploded = parsed.select("payload_id", "endpoint", "fetched_at", F.posexplode_outer("records").alias("position", "rec"))
    values = [record_value(F.col(f"rec.`{name}`"), kind).alias(name) for name, kind in fields]
    return exploded.where("position is not null" if odd_elements else "rec is not null").select(
        "payload_id", "endpoint", "fetched_at", F.col("position").cast("int"), *values)


def usable_records(payloads: DataFrame, endpoint: str | None = None, odd_elements: bool = False) -> DataFrame:
    """Records of every usable payload (of one endpoint), each stored payload counted once.

    Failed responses and other endpoints are left out at the scan.
    """
    wanted = payloads.where("http_status = 200")
    if endpoint is not None:
        wanted = wanted.where(F.col("endpoint") == endpoint)
    return unwrap_records(parse_payloads(distinct_payloads(wanted)), odd_elements=odd_elements)


def record_place(endpoint="endpoint") -> Column:
    """The record's place: ``region`` for illness visits, ``location`` for hospitalisations."""
    return F.when(F.col(endpoint) == "ili", F.col("region")).otherwise(F.col("location"))


def feed_record_rows(records: DataFrame) -> DataFrame:
    """The generic record view: ids, place, week, issue, lag and release date."""
    return records.select("payload_id", "endpoint", "fetched_at", "position",
                          record_place().alias("place"), "epiweek", "issue", "lag", "release_date")


def region_week_requests(windows: DataFrame, endpoint: str, base_url: str,
                         regions: Sequence[str] = STATE_CODES, chunk_size: int | None = None,
                         place_param: str = "regions") -> DataFrame:
    """One request per window and chunk of regions.

    ``windows`` holds ``start`` and ``stop`` dates (and optionally
    ``payload_id``); the URL carries the comma-joined regions and the
    ``YYYYWW-YYYYWW`` range.  Regions are a literal array, so no join is
    needed; ``chunk_size`` splits long region lists over several requests.
    """
    regions = list(regions)
    size = chunk_size or len(regions)
    chunks = [regions[i:i + size] for i in range(0, len(regions), size)]
    chunk_col = F.explode(F.array(*[F.lit(",".join(c)) for c in chunks])).alias("_places")
    cols = [c for c in windows.columns if c not in ("start", "stop")]
    out = windows.select(*cols, week_range("start", "stop").alias("epiweeks"), chunk_col)
    url = F.concat(F.lit(f"{base_url}?endpoint={endpoint}&{place_param}="), F.col("_places"),
                   F.lit("&epiweeks="), F.col("epiweeks"))
    return out.select(*cols, F.lit(endpoint).alias("endpoint"), url.alias("request_url"))


def http_get(url: str, timeout: float = 60.0) -> tuple[int, str]:
    """GET a URL (``http``, ``https`` or ``file``) and return (status, body text)."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace")


def ask(url: str, transport: Callable[[str], tuple[int, str]], tries: int, pause: float) -> tuple[int | None, str | None, int]:
    """Status and body of the last answer to a request, and how often it was asked; both are null without any answer."""
    status = body = None
    for attempt in range(1, tries + 1):
        try:
            status, body = transport(url)
        except (OSError, http.client.HTTPException):
            body = None
        else:
            if status == 200:
                return status, body, attempt
        if attempt < tries:
            time.sleep(pause)
    return status, body, tries


def fetch_payloads(requests: DataFrame, transport: Callable[[str], tuple[int, str]] = http_get,
                   tasks: int | None = None, tries: int = 3, pause: float = 1.0) -> DataFrame:
    """Fetch each request on the executors and return stored-payload rows.

    A request that fails is tried again, ``tries`` times in all with ``pause``
    seconds between; one that never gets an answer has status 0 and no body.

    ``requests`` needs ``payload_id``, ``endpoint`` and ``request_url``.
    ``tasks`` bounds how many requests run at once against the service.
    The result should be written once and read back: a recomputed frame
    would fetch again.
    """
    if tasks:
        requests = requests.repartition(int(tasks))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for url in pdf["request_url"]:
                status, body, _ = ask(url, transport, tries, pause)
                statuses.append(status or 0)
                bodies.append(body or "")
                times.append(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))
            yield pd.DataFrame({
                "payload_id": pdf["payload_id"].astype("int64"),
                "endpoint": pdf["endpoint"],
                "request_url": pdf["request_url"],
                "fetched_at": pd.Series(times, dtype="datetime64[us]"),
                "http_status": pd.Series(statuses, dtype="int32"),
                "body": bodies,
            })

    return requests.select("payload_id", "endpoint", "request_url").mapInPandas(fetch, PAYLOAD_TYPE)
