"""Delivering documents to a search index, with an account of every one.

The index answers a bulk request with a status for each document.  Documents
it was too busy for are sent again; stored and refused ones are not, so a
refused document never costs its neighbours.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_table

# Functions of this module run inside Python tasks; ship them by value so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUSY = 429
DELIVERY_TYPE = "index_name string, _id string, attempts int, status int"


def http_post(url: str, body: bytes) -> tuple[int, str]:
    """POST newline-delimited JSON and return (status, answer); an error status is an answer too."""
    request = urllib.request.Request(url, data=body, method="POST", headers={"Content-Type": "application/x-ndjson"})
    try:
        with urllib.request.urlopen(request, timeout=120) as response:
            return int(response.status), response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        return int(error.code), error.read().decode("utf-8", errors="replace")


def item_statuses(status: int, answer: str, count: int) -> list[int]:
    """The status of each document of a bulk request, in its order.

    If the answer does not list all of them, the request's own status holds
    for each; a server error counts as busy, since none can be known to be stored.
    """
    try:
        found = [int(next(iter(item.values()))["status"]) for item in json.loads(answer)["items"]]
    except (ValueError, KeyError, TypeError, AttributeError, StopIteration):
        found = []
    return found if len(found) == count else [BUSY if status >= 500 or status < 300 else status] * count


def deliver_documents(docs: DataFrame, url: str, transport: Callable[[str, bytes], tuple[int, str]] = http_post,
                      tries: int = 5, per_request: int = 500, pause: float = 0.0) -> DataFrame:
    """Send ``index_name``, ``_id`` and ``_source`` rows; one row per document with its attempts and last status.

    A busy document is sent up to ``tries`` times, after ``pause`` seconds
    that double each time.  Each task sends its own documents; if one is lost,
    another sends them again, which changes nothing in the index.
    """
    def send(rows: list[tuple]) -> list[tuple]:
        statuses, attempts, waiting = [BUSY] * len(rows), [0] * len(rows), list(range(len(rows)))
        for attempt in range(tries):
            if attempt:
                time.sleep(pause * 2 ** (attempt - 1))
            lines = []
            for i in waiting:
                name, key, source = rows[i]
                lines += [json.dumps({"index": {"_index": name, "_id": key}}), source]
            try:
                answer = transport(url, ("\n".join(lines) + "\n").encode())
            except OSError:
                answer = (503, "")
            for i, status in zip(waiting, item_statuses(*answer, len(waiting))):
                statuses[i], attempts[i] = status, attempts[i] + 1
            waiting = [i for i in waiting if statuses[i] == BUSY]
            if not waiting:
                break
        return [(name, key, tried, status) for (name, key, _), tried, status in zip(rows, attempts, statuses)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = list(pdf.itertuples(index=False, name=None))
            for start in range(0, len(rows), per_request):
                yield pd.DataFrame(send(rows[start:start + per_request]), columns=["index_name", "_id", "attempts", "status"])

    sent = docs.select("index_name", "_id", "_source").mapInPandas(run, DELIVERY_TYPE)
    # Stored at once: computing it again would send everything again.
    return work_table(sent, "deliveries")


def delivery_counts(deliveries: DataFrame) -> DataFrame:
    """Per index: documents stored, refused and given up on, and how many were sent more than once."""
    stored, busy = F.col("status").between(200, 299), F.col("status") == BUSY
    return deliveries.groupBy("index_name").agg(
        F.count_if(stored).alias("stored"), F.count_if(~stored & ~busy).alias("refused"), F.count_if(busy).alias("given_up"),
        F.count_if(F.col("attempts") > 1).alias("resent"))
