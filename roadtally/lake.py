"""Data lake layout: the location of every output table and file.

::

    landing/     raw archives and API responses, as downloaded
    parsed/      counts and stations per feed, region and month, from raw tables and downloads
    quarantine/  rejected records and files, with the rejection reason
    months/      one folder per month with the published tables and station files
    current/     tables maintained by merge and streaming jobs
    restricted/  purchased coordinate files, and the master, viewer files and extracts that contain them
    extracts/    other extracts and summaries
    reports/     verification reports and metrics from the latest run of each job
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from roadtally import storage
from roadtally.errors import MissingInput
from roadtally.functions.columns import named
from roadtally.runtime import new_scratch_path
from roadtally.schemas import (
    COUNTS,
    FIVE_MINUTE,
    HIGHWAY_STATIONS,
    HOURLY,
    MASTER,
    POLICE_STATIONS,
    STATION_DAYS,
    Schema,
    text,
)
from roadtally.sinks.tables import (
    MonthlyDataset,
    Table,
    partition_predicate,
    replace_partitions,
)
from roadtally.sinks.versioned import VersionedTable
from roadtally.storage import Partition

log = logging.getLogger(__name__)

# The year_month partition value for results that cover the whole input rather than a single month.
ALL_MONTHS_PARTITION = "all"

# Lineage columns for downloaded counts. The first column identifies the source file.
ARCHIVE_LINEAGE_SCHEMA = {
    "archive_id": "bigint",
    "line_no": "bigint",
    "published_at": "timestamp_ntz",
}
RESPONSE_LINEAGE_SCHEMA = {
    "response_id": "bigint",
    "line_no": "bigint",
    "fetched_at": "timestamp_ntz",
}


def with_all_months_partition(df: DataFrame) -> DataFrame:
    """Set ``year_month`` to ``ALL_MONTHS_PARTITION``."""
    return df.withColumn("year_month", lit(ALL_MONTHS_PARTITION))


def _repartition_by_folder(
    stations: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Repartition by output folder so that the many small station files are not all written by one task."""
    return stations.repartition(
        stations.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


@dataclass(frozen=True)
class ParsedFeed:
    """Counts and stations parsed from a raw table. Jobs resume per unit, which is one partition of both tables."""

    counts: Table
    stations: Table

    @property
    def unit(self) -> tuple[str, ...]:
        """The partition columns that identify a unit."""
        return self.counts.partition_by

    def finished(self, month: str | None = None) -> set[Partition]:
        """Return the partitions that are complete in both tables, optionally filtered to ``month``."""
        complete = (
            self.counts.complete_partitions() & self.stations.complete_partitions()
        )
        return {
            partition
            for partition in complete
            if month in (None, partition[self.unit.index("year_month")])
        }

    def months(self, month: str | None = None) -> set[str]:
        """Return the months that have a complete partition, optionally filtered to ``month``."""
        return {
            partition[self.unit.index("year_month")]
            for partition in self.finished(month)
        }

    def store_counts(self, counts: DataFrame) -> None:
        """Overwrite the partitions present in ``counts`` without marking them complete."""
        self.counts.replace(counts)

    def store_stations(self, stations: DataFrame) -> None:
        """Overwrite the partitions present in ``stations`` without marking them complete."""
        self.stations.replace(_repartition_by_folder(stations, self.unit))

    def finish(self, partitions: Sequence[Partition]) -> None:
        """Mark ``partitions`` complete in both tables. They are not visible to readers until then."""
        self.counts.mark_complete(partitions)
        self.stations.mark_complete(partitions)

    def summary(self) -> DataFrame:
        """Return the row count, total volume and station count of each complete partition."""
        counts = (
            self.read(self.counts)
            .groupBy(*self.unit)
            .agg(*named(n_rows="count(*)", total_volume="sum(volume)"))
        )
        stations = (
            self.read(self.stations)
            .groupBy(*self.unit)
            .agg(*named(n_stations="count(*)"))
        )
        return counts.join(stations, list(self.unit))

    def read(self, table: Table, month: str | None = None) -> DataFrame:
        """Read the complete partitions of ``counts`` or ``stations``, optionally filtered to ``month``."""
        partitions = self.finished(month)
        df = table.read()
        return (
            df
            if partitions == set(table.partitions())
            else df.filter(partition_predicate(self.unit, partitions))
        )


class DownloadedFeed:
    """Counts, stations and rejected lines parsed from the files under ``landing_path``.

    A unit is one landing partition, keyed by the request parameters and rebuilt whenever its files change. A
    download may contain readings from other months, so rows are also partitioned by observation month (``obs_month``).
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        landing_path: str,
        unit_cols: Sequence[str],
        lineage_schema: Schema,
        stations: Schema,
    ):
        self.unit = tuple(unit_cols)
        self.filed_by = (*unit_cols, "obs_month")
        self.counts = lake.versioned(
            f"parsed/{name}_counts", {**COUNTS, **lineage_schema}, self.filed_by
        )
        self.stations = lake.versioned(
            f"parsed/{name}_stations", stations, self.filed_by
        )
        rejected_schema = {
            next(iter(lineage_schema)): "bigint",
            "line_no": "bigint",
            **text("line", "verdict"),
        }
        self.rejected = lake.versioned(
            f"quarantine/{name}_lines", rejected_schema, unit_cols
        )
        self._landing = landing_path
        self._record = f"{lake.root}/parsed/{name}_units.json"

    def landed(self) -> list[Partition]:
        """List the units whose landing folder is not empty."""
        units = storage.list_partitions(self._landing, self.unit)
        return [
            unit
            for unit in units
            if storage.list_children(
                storage.get_partition_path(self._landing, self.unit, unit)
            )
        ]

    def fingerprint(self, unit: Partition) -> str:
        """Return a fingerprint of the unit's current landing files."""
        return storage.fingerprint(
            storage.get_partition_path(self._landing, self.unit, unit)
        )

    def built_from(self) -> dict[Partition, str]:
        """Return the source fingerprint recorded for each completed unit."""
        entries = (
            json.loads(storage.read_bytes(self._record))
            if storage.exists(self._record)
            else []
        )
        return {tuple(unit): fingerprint for unit, fingerprint in entries}

    def replace(
        self, table: VersionedTable, df: DataFrame, units: Collection[Partition]
    ) -> None:
        """Overwrite all data for ``units`` in one of the feed's tables with ``df``."""
        table.replace(
            df,
            clearing=[
                partition
                for partition in table.partitions()
                if partition[: len(self.unit)] in units
            ],
        )

    def store_stations(self, stations: DataFrame, units: Collection[Partition]) -> None:
        """Overwrite the stations for ``units``."""
        self.replace(self.stations, _repartition_by_folder(stations, self.unit), units)

    def finish(self, fingerprints: Mapping[Partition, str]) -> None:
        """Mark units complete by recording the source fingerprints that all their tables were built from."""
        storage.write_bytes(
            self._record,
            json.dumps(sorted((self.built_from() | fingerprints).items())).encode(),
        )

    def partitions(self, month: str | None = None) -> list[Partition]:
        """List the partitions of ``counts``, optionally filtered to one observation month."""
        return [
            partition
            for partition in self.counts.partitions()
            if month in (None, partition[-1])
        ]

    def months(self, month: str | None = None) -> set[str]:
        """Return the observation months that have counts, optionally filtered to ``month``."""
        return {partition[-1] for partition in self.partitions(month)}

    def read(self, table: VersionedTable, month: str | None = None) -> DataFrame:
        """Read ``counts`` or ``stations``, optionally filtered to one observation month.

        In the result, ``year_month`` is the observation month and ``named_month`` is the month of the download request.
        """
        df = table.read(self.partitions(month))
        return df.withColumnRenamed("year_month", "named_month").withColumnRenamed(
            "obs_month", "year_month"
        )


class Lake:
    """Output tables and paths under ``root``, which defaults to a new folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            storage.qualify_path(spark, root)
            if root
            else new_scratch_path(spark, "lake")
        )
        self.landed_archives = f"{self.root}/landing/police"
        self.landed_responses = f"{self.root}/landing/highway"
        self.coordinate_files = f"{self.root}/restricted/coordinates"
        self.police_rows = f"{self.root}/parsed/police_rows"
        self.months = f"{self.root}/months"
        self.viewer = f"{self.root}/restricted/viewer"
        self.reports = f"{self.root}/reports"

        region_month_cols = ("region_key", "year_month")
        month_cols = ("year_month",)
        self.police = ParsedFeed(
            self.table(
                "parsed/police_rows/dataset=counts",
                {**COUNTS, "published_at": "timestamp_ntz"},
                region_month_cols,
            ),
            self.table("parsed/police_stations", POLICE_STATIONS, region_month_cols),
        )
        self.highway = ParsedFeed(
            self.table("parsed/highway_counts", COUNTS, month_cols),
            self.table("parsed/highway_stations", HIGHWAY_STATIONS, month_cols),
        )
        self.archives = DownloadedFeed(
            self,
            "archive",
            self.landed_archives,
            region_month_cols,
            ARCHIVE_LINEAGE_SCHEMA,
            POLICE_STATIONS,
        )
        self.responses = DownloadedFeed(
            self,
            "response",
            self.landed_responses,
            month_cols,
            RESPONSE_LINEAGE_SCHEMA,
            HIGHWAY_STATIONS,
        )
        archive_schema = {
            "archive_id": "bigint",
            **text(*region_month_cols, "file_name"),
        }
        self.archive_receipts = self.versioned(
            "landing/police_receipts", {**archive_schema, "is_empty": "boolean"}
        )
        self.archive_statuses = self.versioned(
            "parsed/archive_statuses", {**archive_schema, **text("status", "digest")}
        )
        self.refused_archives = self.versioned(
            "quarantine/refused_archives", {**archive_schema, "status": "string"}
        )
        self.unreadable_coordinates = self.versioned(
            "quarantine/coordinate_files", text("file_path", "error")
        )

        self.counts = MonthlyDataset(spark, self.months, "counts", COUNTS, ["source"])
        self.hourly = MonthlyDataset(
            spark, self.months, "counts_unified_1h", HOURLY, ["source"]
        )
        self.station_days = MonthlyDataset(
            spark, f"{self.root}/parsed/figures", "station_days", STATION_DAYS
        )
        self.five_minute = MonthlyDataset(
            spark, self.months, "counts_unified_5m", FIVE_MINUTE, ["source"]
        )
        self.all_stations = MonthlyDataset(
            spark, self.months, "stations_all_restricted", MASTER
        )
        self.open_stations = MonthlyDataset(spark, self.months, "stations_open", MASTER)
        self.master = self.versioned("restricted/station_master", MASTER, month_cols)

    def table(self, folder: str, schema: Schema, partition_by: Sequence[str]) -> Table:
        """Return the unversioned table in ``folder``."""
        return Table(self.spark, f"{self.root}/{folder}", schema, partition_by)

    def versioned(
        self, folder: str, schema: Schema, partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Return the versioned table in ``folder``. Writes to it are atomic."""
        return VersionedTable(self.spark, f"{self.root}/{folder}", schema, partition_by)

    def current(
        self, name: str, schema: Schema, partition_by: Sequence[str] = ()
    ) -> VersionedTable:
        """Return a table maintained by merge or streaming jobs."""
        return self.versioned(f"current/{name}", schema, partition_by)

    def store_whole(self, folder: str, df: DataFrame) -> DataFrame:
        """Overwrite the entire versioned table in ``folder``, even if ``df`` is empty, and read it back."""
        table = self.versioned(folder, dict(df.dtypes))
        table.replace(df)
        return table.read()

    def master_months(self, month: str | None = None) -> list[str]:
        """List ``month``, or all calendar months with a station master. Raise ``MissingInput`` if no master is found."""
        stored_months = [year_month for (year_month,) in self.master.partitions()]
        months = [
            m
            for m in stored_months
            if m == month or (month is None and m != ALL_MONTHS_PARTITION)
        ]
        if not months:
            raise MissingInput(
                f"found no station master for {month or 'any month'}; run the stations step first"
            )
        return months

    def read_master(self, month: str | None = None) -> DataFrame:
        """Read the station master for the months returned by ``master_months``."""
        return self.master.read(
            (year_month,) for year_month in self.master_months(month)
        )

    def month_file(self, name: str) -> Column:
        """Build the path to the file ``name`` in each row's ``year_month`` folder."""
        return concat(lit(f"{self.months}/year_month="), "year_month", lit(f"/{name}"))

    def viewer_file(self, name: Column) -> Column:
        """Build the path to the viewer file ``name`` for each row's ``year_month``."""
        return concat(lit(f"{self.viewer}/"), "year_month", lit("/"), name)

    def quarantine(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Write ``df`` to quarantine, overwriting matching partitions so that reruns are idempotent."""
        replace_partitions(df, f"{self.root}/quarantine/{name}", partition_by)

    def report(self, name: str, metrics_df: DataFrame) -> list[dict]:
        """Collect a small summary (e.g. one row per source and month), log it, save it as JSON and return it."""
        rows = [row.asDict() for row in metrics_df.collect()]
        content = json.dumps(rows, ensure_ascii=False, default=str)
        log.info("%s: %s", name, content)
        storage.write_bytes(f"{self.reports}/{name}.json", content.encode())
        return rows
