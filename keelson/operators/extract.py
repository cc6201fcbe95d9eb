"""Selecting provider records by pull window, and paging them.

A provider answers a request for one brand, one date field and one window
with the records whose chosen date falls in ``[from, to)``, page by page.
``window_extract`` computes that answer for every window at once with a
binned range join; ``paged_extract`` calls a real page function for each
window in parallel, one window per Arrow batch row.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.reconcile import GAME_ENTITY, range_join

CREATED_FIELD = "createdDate"
DEFAULT_PAGE_SIZE = 100

PAGE_SCHEMA = (
    "batch_id string, page int, total_pages int, total_records long, api_success boolean, "
    "error_message string, records array<string>"
)


def window_extract(source: DataFrame, batch_runs: DataFrame) -> DataFrame:
    """(window batch, source record) pairs whose chosen date is in the window.

    The chosen field is ``source_created_at`` for createdDate windows and
    ``source_updated_at`` for any other date field; one range join runs per
    field and the results are unioned.
    """
    windows = batch_runs.filter(
        (F.col("source_entity") == GAME_ENTITY) & F.col("requested_from").isNotNull() & F.col("requested_to").isNotNull()
    ).select("batch_id", "brand_key", "requested_from", "requested_to", "date_field")
    src = source.withColumnRenamed("brand_key", "brand")
    by_created = range_join(src, windows.filter(F.col("date_field") == CREATED_FIELD), "brand", "source_created_at")
    by_updated = range_join(
        src, windows.filter(~F.col("date_field").eqNullSafe(F.lit(CREATED_FIELD))), "brand", "source_updated_at"
    )
    cols = ["batch_id", F.col("brand").alias("brand_key"), "platform", "external_id", "source_created_at", "source_updated_at"]
    return by_created.select(*cols).unionByName(by_updated.select(*cols))


def paged_extract(
    windows: DataFrame,
    fetch_page: Callable[[dict, int, int], dict],
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Fetch every page of every window; one output row per page fetched.

    ``fetch_page(window, page, page_size)`` returns a dict with ``records``
    (a list of JSON-serialisable objects), ``total_pages``,
    ``total_records`` and ``success``.  Windows are spread over tasks, so
    windows are fetched in parallel and each task keeps only one page in
    memory.  A page that fails stops its window; the window's pull then
    counts as failed.
    """

    def pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for window in frame.to_dict("records"):
                page, total = 1, 1
                while page <= total:
                    try:
                        resp = fetch_page(window, page, page_size)
                        ok = bool(resp.get("success", True))
                        err = None if ok else str(resp.get("error", "page unsuccessful"))
                    except Exception as exc:
                        resp, ok, err = {}, False, f"{type(exc).__name__}: {exc}"
                    total = int(resp.get("total_pages") or 1)
                    records = [json.dumps(r, separators=(",", ":")) for r in resp.get("records", [])]
                    yield pd.DataFrame(
                        [
                            {
                                "batch_id": window["batch_id"],
                                "page": page,
                                "total_pages": total,
                                "total_records": int(resp.get("total_records") or len(records)),
                                "api_success": ok,
                                "error_message": err,
                                "records": records,
                            }
                        ]
                    )
                    if not ok:
                        break
                    page += 1

    spread = windows.repartition(windows.sparkSession.sparkContext.defaultParallelism, "batch_id")
    return spread.mapInPandas(pages, PAGE_SCHEMA)


def page_completeness(pages: DataFrame, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Per pull: expected and fetched pages, and empty versus failed pulls."""
    agg = pages.groupBy("batch_id").agg(
        F.max("total_records").alias("total_records"),
        F.countDistinct("page").alias("pages_fetched"),
        F.sum(F.size("records")).alias("records_fetched"),
        F.bool_and("api_success").alias("api_success"),
    )
    expected = F.greatest(F.lit(1), F.ceil(F.col("total_records") / F.lit(page_size))).cast("long")
    status = (
        F.when(~F.col("api_success"), F.lit("failed"))
        .when(F.col("total_records") == 0, F.lit("empty"))
        .when(F.col("pages_fetched") < expected, F.lit("incomplete"))
        .otherwise(F.lit("complete"))
    )
    return agg.select(
        "batch_id",
        expected.alias("pages_expected"),
        F.col("pages_fetched").cast("long"),
        F.col("records_fetched").cast("long"),
        F.col("total_records").cast("long"),
        "api_success",
        (F.col("api_success") & (F.col("pages_fetched") >= expected)).alias("pagination_complete"),
        status.alias("status"),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """One row per record of successful pages."""
    return pages.filter("api_success").select("batch_id", "page", F.explode("records").alias("payload"))
