"""Parse raw tables and landed files into counts and stations.

Each loader skips completed partitions, quarantines invalid input, reports row and station counts for the
partitions it loaded, and returns those partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from roadtally import storage
from roadtally.errors import MissingInput
from roadtally.functions.columns import named
from roadtally.functions.times import month_code
from roadtally.lake import (
    ALL_MONTHS_PARTITION,
    ARCHIVE_LINEAGE_SCHEMA,
    RESPONSE_LINEAGE_SCHEMA,
    DownloadedFeed,
    Lake,
    ParsedFeed,
)
from roadtally.operators import validation
from roadtally.operators.counts import (
    highway_counts,
    filter_highway_month,
    highway_rows,
    in_police_month,
    police_counts,
    union_highway_feeds,
    cast_police_columns,
    with_month,
)
from roadtally.operators.stations import (
    RAW_ATTRIBUTE_COLUMNS,
    select_best_variants,
    highway_stations,
    aggregate_police_variants,
)
from roadtally.runtime import (
    cached,
    materialize,
    run_concurrently,
    scratch_scope,
    snapshot,
)
from roadtally.schemas import CLASS_COUNT_COLUMNS
from roadtally.sinks.files import write_files
from roadtally.sinks.tables import Table, partition_predicate
from roadtally.sources import archives, coordinate_files, responses
from roadtally.storage import Partition

_PASSTHROUGH_COLUMNS = (*RAW_ATTRIBUTE_COLUMNS, "published_at")


@dataclass(frozen=True)
class Selection:
    """The partitions to load, optionally filtered by month and region. ``rebuild`` includes completed partitions.

    The highway feed is national, so ``region_keys`` does not filter it.
    """

    month: str | None = None
    region_keys: Sequence[str] | None = None
    rebuild: bool = False

    def _values(self, columns: Sequence[str]) -> list[Sequence[str] | None]:
        values_by_column = {
            "year_month": None if self.month is None else [self.month],
            "region_key": self.region_keys,
        }
        return [values_by_column[column] for column in columns]

    def covers(self, columns: Sequence[str], unit: Partition) -> bool:
        """Return whether the partition ``unit``, keyed by ``columns``, is selected."""
        return all(
            values is None or value in values
            for value, values in zip(unit, self._values(columns))
        )

    def covers_row(self, columns: Sequence[str]) -> Column:
        """Return a row-level predicate on ``columns`` equivalent to ``covers``."""
        predicate = lit(True)
        for column, values in zip(columns, self._values(columns)):
            predicate &= values is None or col(column).isin(list(values))
        return predicate

    def is_done(self, feed: ParsedFeed) -> bool:
        """Return whether the load can be skipped without reading the input."""
        values = self._values(feed.unit)
        return (
            not self.rebuild
            and None not in values
            and set(product(*values)) <= feed.finished()
        )

    def is_pending(self, feed: ParsedFeed) -> Column:
        """Return a predicate matching rows in partitions that need loading."""
        completed = set() if self.rebuild else feed.finished()
        return self.covers_row(feed.unit) & (
            ~partition_predicate(feed.unit, completed) if completed else True
        )

    def changed(self, feed: DownloadedFeed) -> dict[Partition, str]:
        """Return the fingerprint of each selected partition whose landed files changed since its last load."""
        previous_fingerprints = {} if self.rebuild else feed.built_from()
        fingerprints = {
            unit: feed.fingerprint(unit)
            for unit in feed.landed()
            if self.covers(feed.unit, unit)
        }
        return {
            unit: fingerprint
            for unit, fingerprint in fingerprints.items()
            if previous_fingerprints.get(unit) != fingerprint
        }

    def lacking(self, available: Iterable[Partition]) -> list[str]:
        """Return the explicitly requested regions and months missing from the ``available`` region-months."""
        found = {
            (region if self.region_keys else None, month if self.month else None)
            for region, month in available
        }
        requested = product(self.region_keys or [None], [self.month])
        return [
            " ".join(filter(None, unit))
            for unit in requested
            if any(unit) and unit not in found
        ]


def _report_sizes(
    lake: Lake, name: str, rows: DataFrame, unit: Sequence[str], n_counts: str
) -> list[Partition]:
    """Report row and station counts per partition, and return the sorted partitions.

    ``n_counts`` is a SQL expression for the number of count records each input row represents.
    """
    grouped = rows.fillna("", list(unit)).groupBy(*unit)
    metrics = lake.report(
        name,
        grouped.agg(
            *named(n_rows=f"sum({n_counts})", n_stations="count(DISTINCT station_uid)")
        ),
    )
    return sorted(tuple(row[column] for column in unit) for row in metrics)


def _needs_quarantine_update(lake: Lake, feed: str, selection: Selection) -> Column:
    """Return a predicate matching rows whose arrival month has no quarantine partition or has the latest one."""
    arrival_column = validation.RULES_BY_TABLE[feed].arrival_column
    needs_update = lit(True)
    partitions = (
        []
        if selection.rebuild
        else storage.list_partitions(
            f"{lake.root}/quarantine/{feed}", ["arrival_month"]
        )
    )
    for (month,) in partitions[:-1]:
        month_start = f"TIMESTAMP_NTZ'{month[:4]}-{month[4:]}-01'"
        needs_update &= expr(
            f"{arrival_column} < {month_start} OR {arrival_column} >= {month_start} + INTERVAL 1 MONTH"
        )
    return needs_update


def _quarantine_rows(lake: Lake, feed: str, unusable: DataFrame) -> None:
    metadata_columns = {
        "feed": lit(feed),
        "arrival_month": month_code(validation.RULES_BY_TABLE[feed].arrival_column),
    }
    lake.quarantine(feed, unusable.withColumns(metadata_columns), ["arrival_month"])


def quarantine_raw(lake: Lake, feed: str, raw: DataFrame) -> None:
    """Quarantine raw rows that have no station or timestamp, preserving their original values.

    These rows have no observation month, so they are partitioned by arrival month.
    """
    _quarantine_rows(
        lake, feed, validation.filter_invalid_rows(raw, validation.RULES_BY_TABLE[feed])
    )


def parsed_police_counts(rows: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert police rows with ``year_month`` to the stored counts schema, keeping region and publication time."""
    return police_counts(
        rows, "published_at", "region_key", "year_month", *extra_columns
    )


def _store_police_rows(lake: Lake, raw: DataFrame, selection: Selection) -> DataFrame:
    """Parse raw rows in one pass, write the pending partitions' counts and the invalid rows, and read both back.

    All rows keep their station attribute columns, which are repetitive and compress well. Invalid rows store
    their remaining columns in the ``original`` struct.
    """
    remaining_columns = [
        name for name in raw.columns if name not in _PASSTHROUGH_COLUMNS
    ]
    in_quarantine_scope = _needs_quarantine_update(lake, "police_raw", selection)
    is_valid = isnull("verdict")
    candidates = raw.filter(
        (in_police_month(selection.month) & selection.covers_row(["region_key"]))
        | in_quarantine_scope
    )
    validated = with_month(validation.with_verdict(candidates, validation.POLICE_RULES))
    routed = validated.filter(
        when(is_valid, selection.is_pending(lake.police)).otherwise(in_quarantine_scope)
    ).withColumns(
        {
            "original": when(~is_valid, struct(*remaining_columns, "verdict")),
            "dataset": when(is_valid, "counts").otherwise("unusable"),
            **{
                column: when(is_valid, col(column)).otherwise(ALL_MONTHS_PARTITION)
                for column in lake.police.unit
            },
        }
    )
    rows = parsed_police_counts(
        cast_police_columns(routed), *RAW_ATTRIBUTE_COLUMNS, "original", "dataset"
    )
    table = Table(
        lake.spark, lake.police_rows, dict(rows.dtypes), ("dataset", *lake.police.unit)
    )
    table.replace(rows)
    return table.read()


def load_police(
    lake: Lake,
    raw: DataFrame,
    regions: DataFrame | None,
    selection: Selection = Selection(),
) -> list[Partition]:
    """Parse raw police rows into counts and stations per region and observation month."""
    feed = lake.police
    if selection.is_done(feed):
        return []
    stored = _store_police_rows(lake, raw, selection)
    counts = stored.filter("dataset = 'counts' AND station_no IS NOT NULL").filter(
        selection.is_pending(feed)
    )
    invalid_rows = (
        stored.filter("dataset = 'unusable'")
        .select(*_PASSTHROUGH_COLUMNS, "original.*")
        .select(*raw.columns, "verdict")
    )
    variants, _ = run_concurrently(
        lake.spark,
        partial(materialize, aggregate_police_variants(counts, ["year_month"])),
        partial(_quarantine_rows, lake, "police_raw", invalid_rows),
    )
    loaded_partitions, _ = run_concurrently(
        lake.spark,
        partial(_report_sizes, lake, "parsed_police", variants, feed.unit, "n_records"),
        partial(
            feed.store_stations, select_best_variants(variants, regions, feed.unit)
        ),
    )
    feed.finish(loaded_partitions)
    return loaded_partitions


def load_highway(
    lake: Lake, feeds: Mapping[str, DataFrame], selection: Selection = Selection()
) -> list[Partition]:
    """Parse the raw hourly tables, keyed by device kind, into counts and stations per month."""
    feed = lake.highway
    if selection.is_done(feed):
        return []
    raw_rows = filter_highway_month(union_highway_feeds(feeds), selection.month)
    rows = with_month(highway_rows(raw_rows)).filter(selection.is_pending(feed))
    raw_tables = {f"{kind}_raw": raw for kind, raw in feeds.items()}
    quarantine_candidates = {
        name: raw.filter(_needs_quarantine_update(lake, name, selection))
        for name, raw in raw_tables.items()
    }
    loaded_partitions, *_ = run_concurrently(
        lake.spark,
        partial(
            _report_sizes,
            lake,
            "parsed_highway",
            rows,
            feed.unit,
            str(len(CLASS_COUNT_COLUMNS)),
        ),
        partial(feed.store_counts, highway_counts(rows, "year_month")),
        partial(feed.store_stations, highway_stations(rows, feed.unit)),
        *(
            partial(quarantine_raw, lake, name, raw)
            for name, raw in quarantine_candidates.items()
        ),
    )
    feed.finish(loaded_partitions)
    return loaded_partitions


def land_archives(lake: Lake, downloads: DataFrame) -> int:
    """Land downloaded police archives by region and month, recording their original names in the receipts table."""
    receipts = downloads.select(
        *archives.ARCHIVE_KEY_COLUMNS,
        "file_name",
        *named(is_empty="coalesce(length(zip_bytes), 0) = 0"),
    )
    files = downloads.select(
        *archives.PARTITION_COLUMNS,
        archives.landed_file_name().alias("file_name"),
        *named(content="coalesce(zip_bytes, X'')"),
    )
    n_landed, _ = run_concurrently(
        lake.spark,
        partial(write_files, files, lake.landed_archives, archives.PARTITION_COLUMNS),
        partial(
            lake.archive_receipts.update,
            receipts,
            receipts.select(*archives.ARCHIVE_KEY_COLUMNS),
        ),
    )
    return n_landed


def quarantine_archives(lake: Lake, statuses: DataFrame) -> None:
    """Overwrite the list of archives to refetch with those that are not ``ok``, including the rejection reason."""
    lake.refused_archives.replace(statuses.filter("status != 'ok'"))


def _record_archive_statuses(
    lake: Lake, statuses: DataFrame, units: Iterable[Partition]
) -> None:
    """Overwrite the archive statuses for the partitions in ``units`` and refresh the list of rejected archives."""
    unchanged_statuses = lake.archive_statuses.read().filter(
        ~partition_predicate(archives.PARTITION_COLUMNS, units)
    )
    lake.archive_statuses.replace(unchanged_statuses.unionByName(statuses))
    receipts = lake.archive_receipts.read().withColumnRenamed("file_name", "own_name")
    all_archives = lake.archive_statuses.read().join(
        receipts, list(archives.ARCHIVE_KEY_COLUMNS), "full"
    )
    resolved_columns = named(
        file_name="coalesce(own_name, file_name)",
        status="coalesce(status, if(is_empty, 'empty', 'ok'))",
    )
    quarantine_archives(
        lake, all_archives.select(*archives.ARCHIVE_KEY_COLUMNS, *resolved_columns)
    )


def load_archives(
    lake: Lake, regions: DataFrame | None, selection: Selection = Selection()
) -> list[Partition]:
    """Parse the landed police archives for each region-month whose files have changed."""
    feed = lake.archives
    changed_partitions = selection.changed(feed)
    if not changed_partitions:
        return []
    landed = archives.scan_archives(lake.spark, lake.landed_archives).filter(
        partition_predicate(feed.unit, changed_partitions)
    )
    with scratch_scope(lake.spark):
        parsed_lines = snapshot(archives.parse_lines(archives.unpack_archives(landed)))
        accepted_lines = archives.filter_accepted_lines(parsed_lines)
        valid_rows = accepted_lines.filter("verdict IS NULL").withColumn(
            "obs_month", month_code("ts")
        )
        counts = police_counts(
            valid_rows.withColumnRenamed("fetched_at", "published_at"),
            *ARCHIVE_LINEAGE_SCHEMA,
            *feed.filed_by,
        )

        def store_stations() -> None:
            variants = materialize(
                aggregate_police_variants(valid_rows, ["year_month", "obs_month"])
            )
            stations = select_best_variants(variants, regions, feed.filed_by)
            run_concurrently(
                lake.spark,
                partial(feed.store_stations, stations, changed_partitions),
                partial(
                    _report_sizes,
                    lake,
                    "parsed_archives",
                    variants,
                    feed.unit,
                    "n_records",
                ),
            )

        run_concurrently(
            lake.spark,
            store_stations,
            partial(
                _record_archive_statuses,
                lake,
                archives.get_archive_statuses(parsed_lines),
                changed_partitions,
            ),
            partial(feed.replace, feed.counts, counts, changed_partitions),
            partial(
                feed.replace,
                feed.rejected,
                accepted_lines.filter("verdict IS NOT NULL"),
                changed_partitions,
            ),
        )
    feed.finish(changed_partitions)
    return sorted(changed_partitions)


def land_responses(lake: Lake, payloads: DataFrame) -> int:
    """Write API responses that are not yet landed as plain CSV files, and return the number written."""
    new_payloads = payloads.join(
        responses.list_landed_files(lake.spark, lake.landed_responses),
        "response_id",
        "left_anti",
    )
    files = with_month(
        responses.to_plain_csv(responses.unescape_payloads(new_payloads)), "obs_date"
    )
    return write_files(
        files.withColumn("file_name", responses.landed_name()),
        lake.landed_responses,
        responses.FOLDERS,
    )


def load_responses(
    lake: Lake, selection: Selection = Selection(), needs_counts: bool = True
) -> list[Partition]:
    """Parse all regions' landed highway files for each month whose files have changed, without deduplicating."""
    feed = lake.responses
    changed_partitions = selection.changed(feed)
    if not changed_partitions and (feed.counts.partitions() or not needs_counts):
        return []
    landed = responses.scan_landed_files(
        lake.spark, lake.landed_responses, responses.TRIVIAL_FILE_BYTES
    )
    with scratch_scope(lake.spark):
        files = snapshot(
            responses.with_layout(
                landed.filter(partition_predicate(feed.unit, changed_partitions))
            )
        )
        files_with_counts = files.filter("size(cells_found) > 0")
        if (
            needs_counts
            and not feed.counts.partitions()
            and files_with_counts.isEmpty()
        ):
            raise MissingInput(
                f"no highway file for {selection.month or 'any month'} has a count column"
            )
        valid_rows = responses.parse_valid_rows(
            responses.parse_wide_lines(files_with_counts)
        ).withColumn("obs_month", month_code("ts"))
        counts = responses.unpivot_response_counts(
            valid_rows, *RESPONSE_LINEAGE_SCHEMA, *feed.filed_by
        )
        run_concurrently(
            lake.spark,
            partial(feed.replace, feed.counts, counts, changed_partitions),
            partial(
                feed.store_stations,
                highway_stations(valid_rows, feed.filed_by),
                changed_partitions,
            ),
            partial(
                feed.replace,
                feed.rejected,
                responses.find_rejected_lines(files),
                changed_partitions,
            ),
            partial(
                _report_sizes,
                lake,
                "parsed_responses",
                valid_rows,
                feed.unit,
                "size(cells_found)",
            ),
        )
    feed.finish(changed_partitions)
    return sorted(changed_partitions)


def land_coordinates(lake: Lake, delivery: DataFrame) -> int:
    """Land delivered coordinate files, named by their escaped paths. Empty files are skipped and reported."""
    files = delivery.filter("length(file_bytes) > 0").select(
        coordinate_files.escape_path("file_path").alias("file_name"),
        col("file_bytes").alias("content"),
    )
    empty_files = delivery.filter("coalesce(length(file_bytes), 0) = 0").select(
        "file_path", lit("empty").alias("error")
    )
    n_landed, _ = run_concurrently(
        lake.spark,
        partial(write_files, files, lake.coordinate_files),
        partial(
            lake.unreadable_coordinates.update,
            empty_files,
            delivery.select("file_path"),
        ),
    )
    return n_landed


def load_coordinates(lake: Lake, files: DataFrame | None = None) -> DataFrame:
    """Parse coordinate ``files``, defaulting to the landed files. Unreadable files are reported by path only."""
    if files is None:
        files = coordinate_files.scan_coordinate_files(
            lake.spark, lake.coordinate_files
        )
    with cached(coordinate_files.find_headers(files)) as inspected_files:
        rows = materialize(coordinate_files.delivered_rows(inspected_files))
        lake.unreadable_coordinates.update(
            coordinate_files.find_unreadable_files(inspected_files),
            inspected_files.select("file_path"),
        )
    return rows
