"""Read paginated endpoints that return an unknown number of pages, each a JSON array."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions import json_values
from tripyard.operators.joins import broadcast_if_small, join_aggregate
from tripyard.operators.reshape import array_of_structs
from tripyard.schemas import API_PAGES_SCHEMA, INTEGER, TEXT, build_schema

FULL = "full"
EMPTY = "empty"
UNREADABLE = "unreadable"
MISSING = "missing"

_FETCHED_PAGES_SCHEMA = build_schema(API_PAGES_SCHEMA, status=TEXT)


@dataclass(frozen=True)
class PaginationConfig:
    """Pagination and retry settings. A wave fetches the next pages of all unfinished feeds."""

    first_wave: int = 8
    largest_wave: int = 4096
    attempts: int = 3
    timeout_seconds: float = 60.0
    backoff_seconds: float = 1.0

    def downloader(
        self,
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Return a self-contained `mapInArrow` function, so executors do not need this package."""
        max_attempts = self.attempts
        timeout = self.timeout_seconds
        backoff = self.backoff_seconds
        pages_per_batch = 32

        def download_page(url: str) -> str | None:
            """Return the response body, or None if not found. Raise once retries are exhausted."""
            for attempt in range(max_attempts):
                time.sleep(backoff * attempt)
                try:
                    with urlopen(url, timeout=timeout) as response:
                        return response.read().decode(errors="replace")
                except (OSError, HTTPException) as error:
                    file_not_found = isinstance(
                        getattr(error, "reason", None), FileNotFoundError
                    )
                    if file_not_found or getattr(error, "code", None) == 404:
                        return None
                    last_error = error
            raise ConnectionError(f"a page failed {max_attempts} times: {last_error}")

        def download_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, pages_per_batch):
                    requests = batch.slice(start, pages_per_batch)
                    bodies = pa.array(
                        map(download_page, requests["url"].to_pylist()), pa.string()
                    )
                    yield requests.drop_columns(["url"]).append_column("body", bodies)

        return download_batches


def with_status(pages: DataFrame) -> DataFrame:
    """Add each page's `status`: full, empty, unreadable or missing (null body)."""
    parsed = pages.select("*", json_values.parse(F.col("body")).alias("_document"))
    document = F.col("_document")
    status = (
        F.when(F.col("body").isNull(), MISSING)
        .when(F.try_variant_get(document, "$[0]", "variant").isNotNull(), FULL)
        .when(json_values.array_elements(document).isNotNull(), EMPTY)
        .otherwise(UNREADABLE)
    )
    return parsed.withColumn("status", status).drop("_document")


def find_end_pages(pages: DataFrame) -> DataFrame:
    """Return each feed's first non-full page from page 1 (`end_page`) and its status (`ending`)."""
    page_number = F.col("page_number")
    # The first missing page must be page 1 or directly follow an existing page.
    candidates = array_of_structs(
        [
            {"end_page": page_number, "status": F.col("status")},
            {
                "end_page": F.try_add(page_number, F.lit(1)),
                "status": F.lit(None).cast(TEXT),
            },
            {"end_page": F.lit(1).cast(INTEGER), "status": F.lit(None).cast(TEXT)},
        ]
    )
    return (
        pages.select("feed_id", F.inline(candidates))
        .filter(F.col("end_page") >= 1)
        .groupBy("feed_id", "end_page")
        .agg(F.coalesce(F.max("status"), F.lit(MISSING)).alias("ending"))
        .filter(F.col("ending") != FULL)
        .groupBy("feed_id")
        .agg(
            F.min("end_page").alias("end_page"),
            F.min_by("ending", "end_page").alias("ending"),
        )
    )


def extract_page_records(pages: DataFrame, end_pages: DataFrame) -> DataFrame:
    """Explode the pages before each feed's end page into variant `record` rows with positions.

    Materialize `end_pages` first, so its size is known and a broadcast can avoid shuffling bodies.
    """
    page_bounds = broadcast_if_small(end_pages).select("feed_id", "end_page")
    valid_pages = join_aggregate(pages, page_bounds, ["feed_id"]).filter(
        (F.col("page_number") >= 1) & (F.col("page_number") < F.col("end_page"))
    )
    page_key = ("feed_id", "page_number")
    return (
        valid_pages.select(*page_key, json_values.parse(F.col("body")).alias("page"))
        .select(
            *page_key,
            F.posexplode(json_values.array_elements(F.col("page"))).alias(
                "index", "record"
            ),
        )
        .select(*page_key, (F.col("index") + 1).alias("record_number"), "record")
    )


def fetch_pages(
    endpoints: DataFrame,
    staging_dir: str,
    config: PaginationConfig = PaginationConfig(),
) -> DataFrame:
    """Download all pages of every feed and return them with their `status`.

    `endpoints` has a `feed_id` and a `url` with a `{page}` placeholder. Executors fetch in waves
    that double in size, so a long feed is distributed across the cluster and needs few waves. Each
    wave is written to `staging_dir` before it is inspected, so losing an executor never refetches
    a stored page. The result may include pages past a feed's end; see `find_end_pages`.
    """
    spark = endpoints.sparkSession
    reader = spark.read.schema(_FETCHED_PAGES_SCHEMA)
    pending, wave_paths = endpoints, []
    first_page, wave_size = 1, config.first_wave
    while not wave_paths or not pending.isEmpty():
        wave_paths.append(f"{staging_dir}/from_page_{first_page}")
        responses = _build_page_requests(pending, first_page, wave_size).mapInArrow(
            config.downloader(), API_PAGES_SCHEMA
        )
        with_status(responses).write.parquet(wave_paths[-1])

        pages_by_feed = reader.parquet(wave_paths[-1]).groupBy("feed_id")
        active_feeds = pages_by_feed.agg(
            F.every(F.col("status") == FULL).alias("more")
        ).filter("more")
        pending = endpoints.join(active_feeds, "feed_id", "left_semi")
        first_page = first_page + wave_size
        wave_size = min(2 * wave_size, config.largest_wave)
    return reader.parquet(*wave_paths)


def _build_page_requests(
    endpoints: DataFrame, first_page: int, length: int
) -> DataFrame:
    page_numbers = F.sequence(
        F.lit(first_page).cast(INTEGER), F.lit(first_page + length - 1).cast(INTEGER)
    )
    url = F.replace("url", F.lit("{page}"), F.col("page_number").cast(TEXT))
    num_partitions = endpoints.sparkSession.sparkContext.defaultParallelism
    return (
        endpoints.withColumn("page_number", F.explode(page_numbers))
        .select(F.col("feed_id").cast(INTEGER), "page_number", url.alias("url"))
        .repartition(num_partitions, "feed_id", "page_number")
    )
