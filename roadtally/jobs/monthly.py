"""Orchestrate the monthly pipeline from ingestion to publication. Each step can also run on its own.

Steps exchange data only through the lake. Each step processes all selected months and regions in the same
Spark jobs, using the month as an additional key. A month is published from all data parsed so far for that
observation month, and a run writes no other month.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadtally import storage
from roadtally.errors import InvalidRequest, MissingInput
from roadtally.feeds import Feeds
from roadtally.functions.columns import named
from roadtally.functions.times import normalise_month
from roadtally.jobs import collate, export, fetch, load, publish
from roadtally.lake import ALL_MONTHS_PARTITION, Lake
from roadtally.operators import report, viewer
from roadtally.operators.coordinates import latest_positions
from roadtally.operators.counts import union_present
from roadtally.operators.hourly import compute_hourly_totals
from roadtally.operators.stations import station_master
from roadtally.runtime import run_concurrently, scratch_scope, snapshot
from roadtally.settings import Settings
from roadtally.sources.download import Fetcher, http_get
from roadtally.storage import Partition

log = logging.getLogger(__name__)

_MONTH_KEYS = ("year_month",)


@dataclass(frozen=True)
class RunContext:
    """Inputs, storage and configuration shared by the steps of a pipeline run."""

    feeds: Feeds
    lake: Lake
    selection: load.Selection
    settings: Settings
    fetcher: Fetcher

    @property
    def month(self) -> str | None:
        """The selected month, or ``None`` for all months."""
        return self.selection.month

    @property
    def period(self) -> str:
        """The month label used in log and error messages."""
        return self.month or "any month"


def _fetch(
    run: RunContext, endpoint: str | None, fetch_job: Callable[..., int]
) -> None:
    if endpoint is None:
        log.info("nothing is fetched, since the settings name no endpoint")
        return
    if run.month is None:
        raise InvalidRequest("fetching needs a month")
    regions = run.feeds.table("region_config")
    if run.selection.region_keys is not None:
        regions = regions.filter(col("region_key").isin(*run.selection.region_keys))
    log.info(
        "landed %d files",
        fetch_job(run.lake, regions, run.month, run.settings, run.fetcher),
    )


def fetch_police(run: RunContext) -> None:
    """Download the police archives that have not been landed yet."""
    _fetch(run, run.settings.catalog_url, fetch.fetch_police)


def fetch_highway(run: RunContext) -> None:
    """Download the highway API responses that have not been landed yet."""
    _fetch(run, run.settings.api_url, fetch.fetch_highway)


def _require_input(
    run: RunContext, available: Iterable[Partition], input_name: str, fetch_step: str
) -> None:
    """Raise ``MissingInput`` if an explicitly requested region or month has neither input nor existing output."""
    if missing := run.selection.lacking(available):
        raise MissingInput(
            f"found no {input_name} for {', '.join(missing)}; run the {fetch_step} step first"
        )


def _available_archive_partitions(lake: Lake) -> list[Partition]:
    return [*lake.archives.landed(), *lake.archives.built_from()]


def _available_response_partitions(lake: Lake) -> list[Partition]:
    return [
        partition[::-1]
        for partition in storage.list_partitions(
            lake.landed_responses, ("year_month", "region_key")
        )
    ]


def parse_police(run: RunContext) -> None:
    """Parse pending region-months from the raw police table and any landed archives that have changed."""
    lake = run.lake
    if not (run.feeds.has_police or _available_archive_partitions(lake)):
        raise MissingInput(
            "found neither police_raw.parquet nor landed archives; run the fetch-police step first"
        )
    load_args = (run.feeds.optional("region_config"), run.selection)
    if run.feeds.has_police:
        load.load_police(lake, run.feeds.table("police_raw"), *load_args)
    load.load_archives(lake, *load_args)
    _require_input(
        run,
        [*lake.police.finished(), *_available_archive_partitions(lake)],
        "police counts",
        "fetch-police",
    )


def ingest_highway(run: RunContext) -> None:
    """Parse pending months from the raw highway tables and any landed responses that have changed."""
    lake = run.lake
    raw_tables = run.feeds.highway_feeds
    if not (raw_tables or _available_response_partitions(lake)):
        raise MissingInput(
            "found neither raw highway tables nor landed responses; run the fetch-mlit step first"
        )
    if raw_tables:
        load.load_highway(lake, raw_tables, run.selection)
    national_partitions = [
        (region, month)
        for region in run.selection.region_keys or [""]
        for month in lake.highway.months()
    ]
    _require_input(
        run,
        [*national_partitions, *_available_response_partitions(lake)],
        "highway counts",
        "fetch-mlit",
    )
    load.load_responses(lake, run.selection, needs_counts=not raw_tables)


def _require_parsed(run: RunContext) -> None:
    if not collate.has_month(run.lake, run.month):
        raise MissingInput(
            f"nothing is parsed for {run.period}; run the parse-police or ingest-mlit step first"
        )


def _require_unified(run: RunContext) -> None:
    if not all(
        table.has_month(run.month)
        for table in (run.lake.counts, run.lake.hourly, run.lake.station_days)
    ):
        raise MissingInput(
            f"no counts are published for {run.period}; run the unify step first"
        )


def build_stations(run: RunContext) -> None:
    """Build each month's station master from all parsed regions and purchased coordinates."""
    _require_parsed(run)
    coordinates = collate.coordinates(run.lake, run.feeds.coordinates)
    positions = None if coordinates is None else latest_positions(coordinates)
    master = station_master(
        *collate.station_lists(run.lake, run.month), positions, _MONTH_KEYS
    )
    publish.publish_master(run.lake, master, coordinates)


def unify(run: RunContext) -> None:
    """Publish each month's counts and hourly totals, including all parsed regions so the overwrite drops none.

    The hourly aggregation pass also collects the daily metrics needed by the report and the summary.
    """
    _require_parsed(run)
    lake = run.lake
    police = collate.police_counts(lake, run.month)
    highway = collate.highway_counts(lake, run.month)

    def publish_totals() -> None:
        police_hourly = snapshot(report.aggregate_police_hourly_with_metrics(police))
        highway_hourly = compute_hourly_totals(highway, _MONTH_KEYS)
        run_concurrently(
            lake.spark,
            partial(
                publish.publish_hourly,
                lake,
                police_hourly.select(highway_hourly.columns).union(highway_hourly),
                run.month,
            ),
            partial(
                lake.station_days.replace,
                report.aggregate_police_daily(police_hourly).unionByName(
                    report.station_days(highway)
                ),
            ),
        )

    counts = police.select(highway.columns).union(highway)
    run_concurrently(lake.spark, publish_totals, partial(lake.counts.replace, counts))


def export_stations(run: RunContext) -> None:
    """Write each month's station files, keeping open data separate from purchased coordinates."""
    lake = run.lake
    master = lake.read_master(run.month)
    months = lake.master_months(run.month)
    run_concurrently(
        lake.spark,
        partial(export.export_open_stations, lake, master, months),
        partial(export.export_restricted_geojson, lake, master, months),
        *(partial(export.export_geoparquet, lake, master, month) for month in months),
    )


def export_viewer(run: RunContext) -> None:
    """Write each month's station layer, frames and index for the map viewer."""
    lake = run.lake
    master = lake.read_master(run.month)
    months = lake.master_months(run.month)
    _require_unified(run)
    hourly = lake.hourly.read_month(run.month)
    police = collate.police_counts(lake, run.month)

    def export_index() -> None:
        index = viewer.build_monthly_index(
            hourly, viewer.build_five_minute_histogram(police)
        )
        export.export_viewer_index(lake, index, run.settings.attribution)

    run_concurrently(
        lake.spark,
        partial(export.export_five_minute_frames, lake, police),
        partial(export.export_hourly_frames, lake, hourly, months),
        partial(export.export_station_layer, lake, master, months),
        export_index,
    )


def verify(run: RunContext) -> None:
    """Write each month's verification report from the published tables."""
    lake = run.lake
    master = lake.read_master(run.month)
    _require_unified(run)
    checks = report.verify(
        lake.station_days.read_month(run.month),
        lake.hourly.read_month(run.month),
        master,
    )
    export.export_report(lake, checks, collate.regions(lake, run.month))


STEPS: dict[str, Callable[[RunContext], None]] = {
    "fetch-police": fetch_police,
    "parse-police": parse_police,
    "fetch-mlit": fetch_highway,
    "ingest-mlit": ingest_highway,
    "stations": build_stations,
    "unify": unify,
    "export": export_stations,
    "export-viewer": export_viewer,
    "verify": verify,
}

# Phases of a full run. Steps within a phase are independent, so they run concurrently.
_INGEST_PHASES = (("fetch-police",), ("fetch-mlit",), ("parse-police", "ingest-mlit"))
_PUBLISH_PHASES = (("stations", "unify"), ("export", "export-viewer", "verify"))


def _resolve_names(
    requested: str | Sequence[str], valid_names: Sequence[str], label: str
) -> list[str]:
    names = (
        [name.strip() for name in requested.split(",")]
        if isinstance(requested, str)
        else list(requested)
    )
    unknown = [name for name in names if name not in valid_names]
    if unknown:
        raise InvalidRequest(
            f"unknown {label}: {', '.join(unknown)} (choose from {', '.join(valid_names)})"
        )
    return names


def _run_phase(run: RunContext, *step_names: str) -> None:
    """Run the given steps concurrently, then clean up their temporary snapshots."""
    log.info("step %s for %s", ", ".join(step_names), run.period)
    with scratch_scope(run.lake.spark):
        run_concurrently(
            run.lake.spark, *(partial(STEPS[name], run) for name in step_names)
        )


def run_steps(
    feeds: Feeds,
    lake: Lake,
    steps: str | Sequence[str] = "all",
    regions: str | Sequence[str] | None = None,
    month: str | None = None,
    settings: Settings = Settings(),
    fetcher: Fetcher = http_get,
    rebuild: bool = False,
) -> RunContext:
    """Validate the step and region names, then run ``steps`` in the order given.

    ``steps`` and ``regions`` accept sequences or comma-separated strings. ``steps="all"`` runs every step in
    dependency order. ``rebuild`` reparses completed region-months, for example after a late or reissued delivery.
    """
    phases = (
        _INGEST_PHASES + _PUBLISH_PHASES
        if steps == "all"
        else [(name,) for name in _resolve_names(steps, list(STEPS), "steps")]
    )
    month = None if month is None else normalise_month(month)
    region_keys = (
        None
        if regions is None
        else _resolve_names(regions, feeds.region_keys, "regions")
    )
    run = RunContext(
        feeds, lake, load.Selection(month, region_keys, rebuild), settings, fetcher
    )
    for phase in phases:
        _run_phase(run, *phase)
    return run


def publish_downloads(
    feeds: Feeds,
    lake: Lake,
    selection: load.Selection = load.Selection(),
    settings: Settings = Settings(),
) -> None:
    """Land the selected regions' rows from the download tables as files, then parse and publish them.

    Regions do not have to be configured and may have only archives or only responses. The raw tables and the
    preloaded coordinate rows are ignored.
    """
    download_feeds = Feeds(
        feeds.spark,
        feeds.data_dir,
        ignoring=("police_raw", "tracan_raw", "cctv_raw", "coord_rows"),
    )
    run = RunContext(download_feeds, lake, selection, settings, http_get)
    region_filter = selection.covers_row(["region_key"])
    landing_specs = (
        (load.land_archives, "police_archives", region_filter),
        (load.land_responses, "api_payloads", region_filter),
        (load.land_coordinates, "coord_files", lit(True)),
    )
    landing_jobs = [
        (land, feeds.table(name).filter(predicate))
        for land, name, predicate in landing_specs
        if feeds.optional(name)
    ]
    run_concurrently(
        lake.spark, *(partial(land, lake, df) for land, df in landing_jobs)
    )
    _require_input(
        run,
        [*_available_archive_partitions(lake), *_available_response_partitions(lake)],
        "download",
        "fetch-police or fetch-mlit",
    )
    run_concurrently(
        lake.spark,
        partial(load.load_archives, lake, feeds.optional("region_config"), selection),
        partial(load.load_responses, lake, selection, needs_counts=False),
    )
    if collate.has_month(lake, selection.month):
        for phase in _PUBLISH_PHASES:
            _run_phase(run, *phase)
    else:
        log.warning(
            "nothing is published, since no download for %s holds a usable count",
            run.period,
        )


def published_summary(lake: Lake, month: str | None = None) -> DataFrame:
    """Return the published row count and total volume per month, dataset and source."""
    summary_specs = (
        (lake.counts, lake.station_days, "n_records", "volume"),
        (lake.hourly, lake.hourly, "1", "volume_1h"),
        (lake.all_stations, lake.all_stations, "1", "NULL"),
        (lake.open_stations, lake.open_stations, "1", "NULL"),
    )
    dataset_metrics = (
        metrics_table.read_month(month).select(
            "year_month",
            "source",
            *named(
                dataset=f"'{dataset.name}'",
                n=f"bigint({count_expr})",
                volume=f"bigint({volume_expr})",
            ),
        )
        for dataset, metrics_table, count_expr, volume_expr in summary_specs
    )
    return (
        union_present(dataset_metrics, "dataset")
        .filter(col("year_month") != ALL_MONTHS_PARTITION)
        .groupBy("year_month", "dataset", "source")
        .agg(*named(n_rows="sum(n)", total_volume="sum(volume)"))
    )
