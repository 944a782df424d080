"""Access to the input tables in a data directory and the DataFrames commonly derived from them."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtally.errors import MissingInput
from roadtally.functions.columns import named
from roadtally.functions.stations import LOCATION_SOURCE_PURCHASED, police_uid
from roadtally.operators import coordinates, counts, hourly, stations
from roadtally.schemas import HIGHWAY_KINDS
from roadtally.sources.tables import read_optional

_STATION_LOCATION_SCHEMA = {
    "station_uid": "string",
    "source": "string",
    "observer_type": "string",
    "lon": "double",
    "lat": "double",
    "location_source": "string",
}


class Feeds:
    """Lazy DataFrames over the tables in ``data_dir``; nothing is computed or persisted until a job requests it.

    DataFrames that combine both networks use the available feeds and fail only if there are none. Tables listed in
    ``ignoring`` are treated as missing.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, ignoring: Iterable[str] = ()
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame | None] = dict.fromkeys(ignoring)

    def optional(self, name: str) -> DataFrame | None:
        """Return an input table, or ``None`` if it does not exist."""
        if name not in self._tables:
            self._tables[name] = read_optional(self.spark, self.data_dir, name)
        return self._tables[name]

    def table(self, name: str) -> DataFrame:
        """Return a required input table, raising ``MissingInput`` if it does not exist."""
        df = self.optional(name)
        if df is None:
            raise MissingInput(f"found no {name}.parquet in {self.data_dir}")
        return df

    @property
    def has_police(self) -> bool:
        """Whether the raw police table is available."""
        return self.optional("police_raw") is not None

    @cached_property
    def highway_feeds(self) -> dict[str, DataFrame]:
        """The available raw hourly highway tables, keyed by device type."""
        tables = {kind: self.optional(f"{kind}_raw") for kind in HIGHWAY_KINDS}
        return {kind: df for kind, df in tables.items() if df is not None}

    @cached_property
    def region_keys(self) -> list[str]:
        """Sorted keys of the configured regions. There are only a few dozen, so they are safe to collect."""
        return sorted(
            key for (key,) in self.table("region_config").select("region_key").collect()
        )

    @cached_property
    def police_rows(self) -> DataFrame:
        """Valid police rows, parsed into typed columns."""
        return counts.police_rows(self.table("police_raw"))

    @cached_property
    def highway_rows(self) -> DataFrame:
        """Valid hourly highway rows in wide format, parsed into typed columns."""
        return counts.highway_rows(counts.union_highway_feeds(self.highway_feeds))

    @cached_property
    def counts(self) -> DataFrame:
        """Counts from all feeds in long format."""
        police_df = counts.police_counts(self.police_rows) if self.has_police else None
        highway_df = (
            counts.highway_counts(self.highway_rows) if self.highway_feeds else None
        )
        return counts.union_present(
            (police_df, highway_df), f"raw feed in {self.data_dir}"
        )

    @cached_property
    def police_hourly(self) -> DataFrame:
        """Hourly totals for the police stations."""
        return hourly.police_hourly(self.police_rows)

    @cached_property
    def highway_hourly(self) -> DataFrame:
        """Hourly totals for the highway stations."""
        return hourly.highway_hourly(self.highway_rows)

    @cached_property
    def hourly(self) -> DataFrame:
        """Hourly totals for both networks."""
        dfs = (
            self.police_hourly if self.has_police else None,
            self.highway_hourly if self.highway_feeds else None,
        )
        return counts.union_present(dfs, f"raw feed in {self.data_dir}")

    def hourly_of(self, station_uids_df: DataFrame) -> DataFrame:
        """Return ``hourly`` for the given ``station_uid`` values, filtering police rows before parsing them."""
        raw_df = self.table("police_raw").withColumn(
            "station_uid", police_uid("joho_gen_code", "station_no")
        )
        police_df = counts.police_rows(
            raw_df.join(station_uids_df, "station_uid", "left_semi")
        )
        highway_df = self.highway_rows.join(station_uids_df, "station_uid", "left_semi")
        return hourly.police_hourly(police_df).unionByName(
            hourly.highway_hourly(highway_df)
        )

    @cached_property
    def coordinates(self) -> DataFrame | None:
        """Parsed purchased coordinate rows, or ``None`` if the table is missing."""
        raw_df = self.optional("coord_rows")
        return None if raw_df is None else coordinates.parse_coordinate_rows(raw_df)

    @cached_property
    def purchased_positions(self) -> DataFrame | None:
        """The latest purchased position of each police station, including stations with no counts."""
        return (
            None
            if self.coordinates is None
            else coordinates.latest_positions(self.coordinates)
        )

    @cached_property
    def police_stations(self) -> DataFrame:
        """The preferred metadata record for each police station, without coordinates."""
        return stations.police_stations(
            self.police_rows, self.optional("region_config")
        )

    @cached_property
    def highway_stations(self) -> DataFrame:
        """The preferred metadata record for each highway station."""
        return stations.highway_stations(self.highway_rows)

    def _master_of(self, police_df: DataFrame | None) -> DataFrame:
        highway_df = self.highway_stations if self.highway_feeds else None
        return stations.station_master(police_df, highway_df, self.purchased_positions)

    @cached_property
    def master(self) -> DataFrame:
        """The station master table for the entire input."""
        return self._master_of(self.police_stations if self.has_police else None)

    def places(self, hourly_df: DataFrame | None = None) -> DataFrame:
        """Return the station master with only device type and position, which avoids ranking metadata variants.

        Pass already computed hourly totals as ``hourly_df`` to avoid another scan of the police feed.
        """
        police_df = None
        if self.has_police:
            readings_df = (
                self.police_rows
                if hourly_df is None
                else hourly_df.filter("source = 'police'")
            )
            police_df = stations.mark_as_unlocated_police(
                readings_df.select("station_uid").distinct()
            )
        return self._master_of(police_df).select(*_STATION_LOCATION_SCHEMA)

    @cached_property
    def known_places(self) -> DataFrame:
        """Like ``places``, but skips the police feed, so it includes purchased positions of stations with no counts.

        Use it when the stations are joined to their counts downstream.
        """
        police_df = self.purchased_positions
        if police_df is not None:
            police_df = police_df.select(
                "*",
                *named(source="'police'"),
                lit(LOCATION_SOURCE_PURCHASED).alias("location_source"),
            )
        df = counts.union_present(
            (police_df, self.highway_stations if self.highway_feeds else None),
            "coordinates",
        )
        return counts.add_missing_columns(df, _STATION_LOCATION_SCHEMA).select(
            *_STATION_LOCATION_SCHEMA
        )
