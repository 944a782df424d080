"""Build the station master by selecting one attribute variant per station from its source rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    lit,
    when,
)

from roadtally.functions.columns import named
from roadtally.functions.geo import is_located
from roadtally.functions.numbers import parse_finite_double
from roadtally.functions.stations import (
    LOCATION_SOURCE_API,
    LOCATION_SOURCE_NONE,
    direction_hint,
    has_open_licence,
    police_uid,
)
from roadtally.operators.coordinates import apply_purchased_positions
from roadtally.operators.counts import add_missing_columns, union_present
from roadtally.operators.ranking import first_per_key, rank_within_groups
from roadtally.runtime import materialize
from roadtally.schemas import HIGHWAY_STATIONS, LINK_COLUMNS, MASTER, POLICE_STATIONS

# Raw police columns that identify and describe a station.
RAW_ATTRIBUTE_COLUMNS = ("joho_gen_code", "station_no", "station_name", *LINK_COLUMNS)

# Attribute columns that define a variant, in tie-break order.
POLICE_ATTRIBUTE_COLUMNS = ("region_key", "name", *LINK_COLUMNS)
HIGHWAY_ATTRIBUTE_COLUMNS = ("observer_type", "pref_code", "road_class", "lon", "lat")


def aggregate_police_variants(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each police station's distinct attribute variants, with their row counts and time ranges."""
    attributes = named(
        name="nullif(station_name, '')",
        **{name: f"nullif({name}, '')" for name in ("region_key", *LINK_COLUMNS)},
    )
    return (
        df.groupBy(*by, "joho_gen_code", "station_no", *attributes)
        .agg(*named(n_records="count(*)", first_ts="min(ts)", last_ts="max(ts)"))
        .withColumn("station_uid", police_uid("joho_gen_code", "station_no"))
    )


def police_variant_order() -> list[Column]:
    """Return the variant sort order: latest link version (as text), then most rows, then smallest values."""
    tie_breakers = [
        asc_nulls_last(name) for name in (*POLICE_ATTRIBUTE_COLUMNS, "joho_gen_code")
    ]
    return [desc_nulls_last("drm_version"), desc("n_records"), *tie_breakers]


def mark_as_unlocated_police(stations: DataFrame) -> DataFrame:
    """Mark rows as police stations whose position is not known yet."""
    return stations.select(
        "*",
        *named(
            source="'police'",
            lon="double(NULL)",
            lat="double(NULL)",
            location_source=f"'{LOCATION_SOURCE_NONE}'",
        ),
    )


def select_best_variants(
    variants: DataFrame, regions: DataFrame | None, by: Sequence[str] = ()
) -> DataFrame:
    """Select each station's best ``aggregate_police_variants`` row. Without ``regions``, ``pref_code`` is null."""
    extra_keys = [name for name in by if name not in POLICE_ATTRIBUTE_COLUMNS]
    best_variants = first_per_key(
        variants, [*by, "station_uid"], police_variant_order()
    )
    if regions is None:
        best_variants = best_variants.withColumn("pref_code", lit(None).cast("string"))
    else:
        best_variants = best_variants.join(
            regions.select("region_key", "pref_code"), "region_key", "left"
        )
    return (
        mark_as_unlocated_police(best_variants)
        .withColumn("direction_hint", direction_hint("name"))
        .select(*POLICE_STATIONS, *extra_keys)
    )


def police_stations(
    df: DataFrame, regions: DataFrame | None, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top-ranked attribute variant of each police station."""
    return select_best_variants(
        aggregate_police_variants(
            df, [name for name in by if name not in POLICE_ATTRIBUTE_COLUMNS]
        ),
        regions,
        by,
    )


def build_variant_history(df: DataFrame) -> DataFrame:
    """Return all attribute variants of each police station, ranked in the station master's order of precedence."""
    variants = materialize(aggregate_police_variants(df))
    ranked = rank_within_groups(
        variants, "station_uid", police_variant_order(), "variant_rank", "n_variants"
    )
    return ranked.select(
        "station_uid",
        "variant_rank",
        *POLICE_ATTRIBUTE_COLUMNS,
        "n_records",
        "first_ts",
        "last_ts",
    )


def highway_variant_order() -> list[Column]:
    """Return the variant sort order: most rows, then smallest values."""
    return [
        desc("n_records"),
        *(asc_nulls_last(name) for name in HIGHWAY_ATTRIBUTE_COLUMNS),
    ]


def highway_stations(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the most frequent attribute variant of each highway station across both device types."""
    variants = df.groupBy(
        *by,
        "station_uid",
        *named(
            station_no="station_code",
            observer_type="kind",
            pref_code="nullif(pref_code, '')",
            road_class="nullif(road_type, '')",
        ),
        parse_finite_double("lon").alias("lon"),
        parse_finite_double("lat").alias("lat"),
    ).agg(
        *named(
            n_records="count(*)",
            source="'mlit'",
            location_source=f"'{LOCATION_SOURCE_API}'",
        )
    )
    return first_per_key(
        variants, [*by, "station_uid"], highway_variant_order()
    ).select(*HIGHWAY_STATIONS, *by)


def station_master(
    police: DataFrame | None,
    highway: DataFrame | None,
    positions: DataFrame | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Union the available station tables, applying purchased ``positions`` to police stations if provided."""
    if police is not None and positions is not None:
        police = apply_purchased_positions(police, positions)
    stations = union_present((police, highway), "police or highway stations")
    return add_missing_columns(stations, MASTER).select(*MASTER, *by)


def located(stations: DataFrame) -> DataFrame:
    """Return the stations that have both coordinates."""
    return stations.filter(is_located())


def build_station_inventory(stations: DataFrame, *keys: str) -> DataFrame:
    """Count total and located stations, grouped by source network and any additional ``keys``."""
    return stations.groupBy("source", *keys).agg(
        count("*").alias("n_stations"), count_if(is_located()).alias("n_located")
    )


def summarise_by_licence(stations: DataFrame) -> DataFrame:
    """Return the station inventory by coordinate source, with a ``licence`` showing whether it may be published."""
    licence = when(has_open_licence(), "open").otherwise("restricted")
    return build_station_inventory(stations, "location_source").select(
        "source", "location_source", licence.alias("licence"), "n_stations", "n_located"
    )


def with_prefecture(df: DataFrame, master: DataFrame) -> DataFrame:
    """Add the ``pref_code`` of each row's station; empty where it is unknown."""
    return df.join(
        master.select("station_uid", *named(pref_code="coalesce(pref_code, '')")),
        "station_uid",
    )


def check_region_codes(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Check whether each police source code is listed by its reporting region (``own``), another region, or none."""
    observed_codes = df.groupBy("region_key", "joho_gen_code").agg(
        *named(n_rows="count(*)", n_stations="count(DISTINCT station_no)")
    )
    regions_by_code = (
        regions.select("region_key", explode("joho_gen_codes").alias("joho_gen_code"))
        .groupBy("joho_gen_code")
        .agg(*named(owners="sort_array(collect_set(region_key))"))
    )
    status = "CASE WHEN owners IS NULL THEN 'unlisted' WHEN array_contains(owners, region_key) THEN 'own' END"
    return (
        observed_codes.join(
            regions.select("region_key", "pref_code"), "region_key", "left"
        )
        .join(regions_by_code, "joho_gen_code", "left")
        .select(
            "region_key",
            "joho_gen_code",
            "pref_code",
            "n_rows",
            "n_stations",
            *named(
                listed_regions="coalesce(owners, array())",
                status=f"coalesce({status}, 'foreign')",
            ),
        )
    )
