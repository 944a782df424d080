"""Download a month's archives and API responses to the landing folders, skipping files already landed."""

from __future__ import annotations

from urllib.parse import urlencode

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    create_map,
    expr,
    format_string,
    lit,
    url_encode,
)

from roadtally.errors import InvalidRequest, MissingInput
from roadtally.functions.columns import named
from roadtally.jobs.load import land_responses
from roadtally.lake import Lake
from roadtally.runtime import materialize
from roadtally.schemas import HIGHWAY_KINDS
from roadtally.settings import Settings
from roadtally.sources import archives, catalog, responses
from roadtally.sources.download import Fetcher, download, download_files, http_get

# Static Web Feature Service (WFS) parameters that request CSV output with longitude/latitude coordinates.
WFS_PARAMETERS = {
    "service": "WFS",
    "version": "2.0.0",
    "request": "GetFeature",
    "srsName": "EPSG:4326",
    "outputFormat": "csv",
    "exceptions": "application/json",
}


def _raise_on_failed_downloads(downloads: DataFrame) -> None:
    failed = downloads.filter("body IS NULL")
    n_failed, sample_error = failed.agg(
        count("*"), F.min(concat_ws(": ", "url", "error"))
    ).first()
    if n_failed:
        raise MissingInput(
            f"{n_failed} downloads failed and will be tried again by the next run, such as {sample_error}"
        )


def report_unlisted(lake: Lake, plan: DataFrame) -> None:
    """Report the region-months in a download plan that are missing from the catalog."""
    lake.report(
        "unlisted_archives",
        plan.filter("url IS NULL").select("region_key", "year_month", "status"),
    )


def fetch_archives(
    lake: Lake, plan: DataFrame, settings: Settings, fetch: Fetcher = http_get
) -> DataFrame:
    """Download the archive for each region-month in ``plan`` from its ``url``, continuing after failures.

    Returns one row per region-month with its ``status`` (``saved``, ``failed`` or ``not_listed``) and either the
    saved file's size and checksum or the ``error``.
    """
    downloads = download_files(
        plan.filter("url IS NOT NULL"),
        lake.landed_archives,
        archives.PARTITION_COLUMNS,
        settings,
        fetch,
    )
    results = downloads.unionByName(
        plan.filter("url IS NULL"), allowMissingColumns=True
    )
    status_expr = "CASE WHEN url IS NULL THEN 'not_listed' WHEN sha256 IS NULL THEN 'failed' ELSE 'saved' END"
    return materialize(
        results.select(
            *archives.PARTITION_COLUMNS,
            "url",
            *named(status=status_expr),
            "n_bytes",
            "sha256",
            "error",
        )
    )


def fetch_police(
    lake: Lake,
    regions: DataFrame,
    month: str,
    settings: Settings,
    fetch: Fetcher = http_get,
) -> int:
    """Download the archives in the live catalog for ``regions`` and ``month``, and return the number landed.

    Archives rejected during parsing are downloaded again. After attempting all downloads, raises ``MissingInput``
    if any region's archive is unavailable, so that an incomplete month is not silently published.
    """
    catalog_request = lake.spark.range(1).select(lit(settings.catalog_url).alias("url"))
    catalog_response = materialize(download(catalog_request, settings, fetch))
    _raise_on_failed_downloads(catalog_response)
    snapshot = catalog_response.select(
        *named(fetched_at="localtimestamp()", catalog_json="CAST(body AS STRING)")
    )
    landed = archives.scan_archives(lake.spark, lake.landed_archives)
    usable_archives = landed.join(
        lake.refused_archives.read(), list(archives.ARCHIVE_KEY_COLUMNS), "left_anti"
    )
    plan = materialize(
        catalog.plan_downloads(
            snapshot, regions, usable_archives, [month], settings.archive_base_url
        )
    )

    results = fetch_archives(
        lake,
        plan.filter("status != 'held'").withColumn("again", lit(True)),
        settings,
        fetch,
    )
    report_rows = lake.report("fetched_archives", results)
    missing = [
        f"{row['region_key']} {month} ({row['error'] or row['status']})"
        for row in report_rows
        if not row["sha256"]
    ]
    if missing:
        raise MissingInput(
            f"these police archives cannot be had: {', '.join(sorted(missing))}"
        )
    return len(report_rows)


def request_url(settings: Settings) -> Column:
    """Build the URL for a ``plan_requests`` row, filtering its layer by road type, time range and bounding box."""
    unconfigured_kinds = [
        kind for kind in HIGHWAY_KINDS if kind not in settings.api_layers
    ]
    if unconfigured_kinds:
        raise InvalidRequest(
            f"the settings name no api_layers for {', '.join(unconfigured_kinds)}"
        )
    layer_by_kind = create_map(
        *(lit(text) for entry in settings.api_layers.items() for text in entry)
    )
    road_type = responses.STATION_COLUMNS["road_type"]
    time_code = responses.STATION_COLUMNS["time_code"]
    cql_filter = format_string(
        f"{road_type}=%s AND {time_code}>=%s AND {time_code}<=%s AND BBOX({responses.GEOMETRY_HEADER},%s,'EPSG:4326')",
        "road_type",
        "time_from",
        "time_to",
        expr("array_join(CAST(bbox AS ARRAY<STRING>), ',')"),
    )
    url_prefix = lit(f"{settings.api_url}?{urlencode(WFS_PARAMETERS)}&typeNames=")
    return concat(
        url_prefix,
        url_encode(layer_by_kind[col("kind")]),
        lit("&cql_filter="),
        url_encode(cql_filter),
    )


def fetch_highway(
    lake: Lake,
    regions: DataFrame,
    month: str,
    settings: Settings,
    fetch: Fetcher = http_get,
) -> int:
    """Fetch missing API responses per region, device kind and day of ``month``, and return the number landed."""
    landed_files = responses.list_landed_files(lake.spark, lake.landed_responses)
    plan = responses.plan_requests(regions, landed_files, [month]).filter(
        "status = 'fetch'"
    )
    request_columns = ("region_key", "kind", "obs_date")
    downloads = materialize(
        download(
            plan.select(*request_columns, request_url(settings).alias("url")),
            settings,
            fetch,
        )
    )
    payload_columns = named(
        response_id="xxhash64(url, region_key)",
        fetched_at="localtimestamp()",
        payload="string(body)",
    )
    n_landed = land_responses(
        lake, downloads.select(*request_columns, *payload_columns)
    )
    _raise_on_failed_downloads(downloads)
    return n_landed
