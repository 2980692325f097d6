"""Landing sales API responses continuously, one feed-day at a time.

Responses stream in as they are fetched. They are grouped by (feed,
request_date) and kept in state until the response that ends the feed-day's
paging (404 or an empty page) or fails it has arrived; then the feed-day's
records are emitted once, or a failure row, and the state keeps only a
"done" marker so that repeated or late responses never emit it again.
Responses seen twice (same page_id) are used once.

State and progress live in the query checkpoint, and the sink writes each
micro-batch idempotently per batch id, so restarts neither lose nor repeat a
feed-day.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import session
from ..functions.json_text import array_elements
from ..sources.sales_api import MAX_ATTEMPTS, RETRY_STATUSES
from .sinks import split_batch_writer

OUTPUT = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("request_date", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("item", T.IntegerType()),
    T.StructField("raw", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("purchase_date", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])

STATE = T.StructType([
    T.StructField("responses", T.StringType()),
    T.StructField("done", T.BooleanType()),
])

RECORD_COLUMNS = ["feed", "request_date", "page", "client", "purchase_date", "product", "price"]


def decide(responses: list[dict]) -> tuple[str, object]:
    """Apply the paging rules to the responses of one feed-day seen so far.

    Returns ('waiting', None) while paging is still open, ('done', pages)
    with the list of (page, source texts of its records) read, or ('failed', reason).
    """
    by_page: dict[int, dict[int, dict]] = {}
    for r in responses:
        by_page.setdefault(int(r["page"]), {})[int(r["attempt"])] = r
    read = []
    page = 1
    while True:
        attempts = by_page.get(page)
        if not attempts:
            return "waiting", None
        chosen = None
        for a in range(1, MAX_ATTEMPTS + 1):
            r = attempts.get(a)
            if r is None:
                return "waiting", None
            if int(r["status"]) not in RETRY_STATUSES:
                chosen = r
                break
        if chosen is None:
            return "failed", f"page {page}: no answer after {MAX_ATTEMPTS} attempts"
        status = int(chosen["status"])
        if status == 404:
            return "done", read
        if status != 200:
            return "failed", f"page {page}: status {status}"
        items = array_elements(chosen["body"])
        if items is None:
            return "failed", f"page {page}: body is not a JSON array"
        if not items:
            return "done", read
        read.append((page, items))
        page += 1


def _text(value):
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _price(value):
    if value is None or isinstance(value, bool):
        return None
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def _emit(feed: str, day: str, outcome: str, detail) -> pd.DataFrame:
    rows = []
    if outcome == "failed":
        rows.append(("failed", feed, day, None, None, None, None, None, None, None, detail))
    else:
        for page, items in detail:
            for i, raw in enumerate(items):
                rec = json.loads(raw)
                rec = rec if isinstance(rec, dict) else {}
                rows.append((
                    "record", feed, day, page, i, raw,
                    _text(rec.get("client")), _text(rec.get("purchase_date")), _text(rec.get("product")),
                    _price(rec.get("price")), None,
                ))
    out = pd.DataFrame(rows, columns=[f.name for f in OUTPUT.fields])
    return out.astype({"page": "Int32", "item": "Int32", "price": "float64"})


def land_feed_day(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Stateful step for one (feed, request_date)."""
    feed, day = key
    if state.exists:
        stored, done = state.get
        if done:
            for _ in batches:
                pass
            return
        seen = json.loads(stored)
    else:
        seen = []
    known = {r["page_id"] for r in seen}
    for pdf in batches:
        for r in pdf.to_dict("records"):
            if r["page_id"] not in known:
                known.add(r["page_id"])
                seen.append({k: r[k] for k in ("page_id", "page", "attempt", "status", "body")})
    outcome, detail = decide(seen)
    if outcome == "waiting":
        state.update((json.dumps(seen), False))
        return
    state.update(("[]", True))
    out = _emit(feed, day, outcome, detail)
    if len(out):
        yield out


def start_api_landing(
    spark: SparkSession,
    responses: DataFrame,
    out_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start landing: records of completed feed-days and failed feed-days, per micro-batch."""
    session.prepare(spark)
    session.ship_package(spark)
    landed = responses.select("page_id", "feed", "request_date", "page", "attempt", "status", "body").groupBy(
        "feed", "request_date"
    ).applyInPandasWithState(land_feed_day, OUTPUT, STATE, "append", GroupStateTimeout.NoTimeout)
    writer = split_batch_writer({
        "records": (f"{out_root}/records", lambda b: b.where(F.col("kind") == "record").drop("kind", "reason")),
        "failures": (
            f"{out_root}/failed_feeds",
            lambda b: b.where(F.col("kind") == "failed").select("feed", "request_date", "reason"),
        ),
    })
    query = landed.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).outputMode("append")
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 minute")
    return query.start()


def landed_records(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/records").select(*RECORD_COLUMNS)


def failed_feed_days(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/failed_feeds").select("feed", "request_date", "reason")
