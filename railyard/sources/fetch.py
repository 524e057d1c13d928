"""Fetching feed documents on executors.

Requests are a DataFrame (one row per URL, for example from
:func:`railyard.operators.ingest.feed_requests`).  Each task fetches the URLs of
its partition and returns one response row per request; a request that raises
becomes a row with null ``status`` and ``body`` and the error text, so one bad
request never fails the job.  The transport is a plain function
``url -> (status, body)`` chosen by the caller, which keeps the fetcher
testable without a network (``file://`` URLs work with the default one).
"""

from __future__ import annotations

import os
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from urllib.parse import parse_qs, urlparse

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railyard.schemas import FEEDS
from railyard.sources.tables import scratch_dir

Transport = Callable[[str], tuple[int, str]]

RESPONSE_SCHEMA = "rer_line string, feed string, url string, status int, body string, error string, fetched_at timestamp"


#: Fetched bodies that a task holds before it passes them on.
BODIES_HELD = 32


def urllib_transport(timeout_s: float = 30.0, headers: dict[str, str] | None = None) -> Transport:
    """Transport fetching URLs with the standard library; HTTP errors keep their status and text."""
    extra = dict(headers or {})

    def fetch(url: str) -> tuple[int, str]:
        req = urllib.request.Request(url, headers=extra)
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                status = getattr(resp, "status", None) or 200
                return int(status), resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return int(err.code), err.read().decode("utf-8", errors="replace")

    return fetch


def _fetch_batches(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = (batch.iloc[i : i + BODIES_HELD] for batch in batches for i in range(0, len(batch), BODIES_HELD))
        for part in parts:
            out = []
            for line, feed, url in zip(part["rer_line"], part["feed"], part["url"]):
                fetched_at = datetime.now(timezone.utc).replace(tzinfo=None)
                try:
                    status, body = transport(url)
                    out.append((line, feed, url, status, body, None, fetched_at))
                except Exception as err:
                    out.append((line, feed, url, None, None, f"{type(err).__name__}: {err}", fetched_at))
            frame = pd.DataFrame(out, columns=["rer_line", "feed", "url", "status", "body", "error", "fetched_at"])
            frame["status"] = frame["status"].astype("Int32")
            yield frame

    return run


def fetch_feeds(requests: DataFrame, transport: Transport | None = None, parallelism: int | None = None) -> DataFrame:
    """Fetch every request's URL on executors; failures give rows with null status.

    ``parallelism`` spreads requests over that many tasks (a request list is
    small, and each fetch waits on the network rather than on CPU).
    """
    transport = transport or urllib_transport()
    reqs = requests.select("rer_line", "feed", "url")
    if parallelism:
        reqs = reqs.repartition(int(parallelism))
    return reqs.mapInPandas(_fetch_batches(transport), RESPONSE_SCHEMA)


def fetch_all_pages(requests: DataFrame, transport: Transport | None = None, parallelism: int | None = None) -> DataFrame:
    """Every item of each request's feed, from all of its pages: ``item_id``, ``start_page`` and ``pos``.

    The first page states how many items there are in total and how many a page
    holds; the other pages are then fetched in parallel.  Raises if a page fails or
    if fewer or more items arrive than the first page states.  The pages are kept in
    the shared scratch folder, so a lost executor doesn't cause new requests for all.
    """
    spark = requests.sparkSession
    folder = scratch_dir(spark, "fetched-pages")

    def number(name: str):
        return F.get_json_object("body", f"$.pagination.{name}").try_cast("long")

    def ids(body: str):
        found = F.lit(None).cast("string")
        for feed in FEEDS:
            found = F.when(F.col("feed") == feed, F.get_json_object(body, f"$.{feed}")).otherwise(found)
        return F.transform(F.from_json(found, "array<struct<id: string>>"), lambda item: item["id"])

    def fetched(wanted: DataFrame, name: str) -> DataFrame:
        pages = fetch_feeds(wanted, transport, parallelism).select(
            "rer_line", "feed", "url", "status", "error", number("total_result").alias("total"), number("items_per_page").alias("size"),
            F.coalesce(number("start_page"), F.lit(0)).cast("int").alias("start_page"), ids("body").alias("ids"))
        pages.write.parquet(f"{folder}/{name}")
        return spark.read.schema(pages.schema).parquet(f"{folder}/{name}")

    first = fetched(requests, "first")
    last = F.ceil(F.col("total") / F.col("size")).cast("int") - 1
    others = first.where((F.col("size") > 0) & (last >= 1)).select(
        "rer_line", "feed", "url", F.explode(F.sequence(F.lit(1), last)).alias("page"))
    others = others.withColumn("url", F.concat("url", F.lit("&start_page="), F.col("page").cast("string")))
    pages = first.unionByName(fetched(others, "others"))
    feeds = pages.groupBy("rer_line", "feed").agg(
        F.sum(F.coalesce(F.size("ids"), F.lit(0))).alias("items"), F.max("total").alias("total"),
        F.count_if(~F.col("status").eqNullSafe(F.lit(200))).alias("failed"), F.max("error").alias("error"))
    wrong = feeds.where((F.col("failed") > 0) | ~F.col("items").eqNullSafe(F.col("total"))).first()
    if wrong is not None:
        raise RuntimeError(f"feed {wrong['feed']} of line {wrong['rer_line']} is incomplete: {wrong['items']} of {wrong['total']} items, "
                           f"{wrong['failed']} failed pages ({wrong['error']})")
    return pages.select("rer_line", "feed", "start_page", F.posexplode("ids").alias("pos", "item_id")).select(
        "rer_line", "feed", "item_id", "start_page", "pos")


def mirror_transport(base_url: str, folder: str) -> Transport:
    """Transport that answers URLs under ``base_url`` from a mirrored copy in ``folder``.

    ``<base_url><rest>?query`` is served from ``<folder>/<rest>.json``, and a later page
    (``start_page=<n>`` in the query) from ``<folder>/<rest>.<n>.json``.  A missing file
    raises, which the fetcher records as a failed request.
    """
    folder = urlparse(folder).path if folder.startswith("file:") else folder

    def fetch(url: str) -> tuple[int, str]:
        if not url.startswith(base_url):
            raise ValueError(f"URL outside the mirrored service: {url}")
        rest, _, query = url[len(base_url):].partition("?")
        page = parse_qs(query).get("start_page", ["0"])[0]
        name = f"{rest}.json" if page == "0" else f"{rest}.{page}.json"
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            return 200, fh.read()

    return fetch
