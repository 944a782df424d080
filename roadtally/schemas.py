"""Schemas of the raw feeds and published tables, as mappings from column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]


def text(*names: str) -> dict[str, str]:
    """Declare string columns."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


DIRECTIONS = ("up", "down")
VEHICLE_CLASSES = ("small", "large", "unknown")
CLASS_COUNT_COLUMNS = tuple(
    f"{direction}_{vehicle_class}"
    for direction in DIRECTIONS
    for vehicle_class in VEHICLE_CLASSES
)

# Highway stations are fixed counters ("tracan") or cameras ("cctv"); each kind has its own device flags.
HIGHWAY_KINDS = ("tracan", "cctv")
FLAGS = {
    "tracan": tuple(
        f"{direction}_{flag}"
        for direction in DIRECTIONS
        for flag in ("missing", "power", "loop", "ultrasonic")
    ),
    "cctv": ("up_gap_flag", "down_gap_flag", "camera_preset"),
}

# Columns that locate a police detector on the digital road map (DRM).
LINK_COLUMNS = (
    "drm_mesh",
    "drm_link_kind",
    "drm_link_no",
    "drm_dist_from_end",
    "drm_version",
)

_HIGHWAY_COMMON_FIELDS = text(
    "station_code",
    "time_code",
    "road_type",
    "pref_code",
    "lon",
    "lat",
    *CLASS_COUNT_COLUMNS,
)
_FEED_TOTAL_FIELDS = text("up_total", "down_total")
_FETCHED_AT_FIELD = {"fetched_at": "timestamp_ntz"}
POSITION = {"lon": "double", "lat": "double"}

INPUTS: dict[str, Schema] = {
    "police_raw": {
        **text(
            "obs_time",
            "joho_gen_code",
            "station_no",
            "station_name",
            "volume",
            *LINK_COLUMNS,
        ),
        "region_key": "string",
        "published_at": "timestamp_ntz",
    },
    "tracan_raw": {
        **_HIGHWAY_COMMON_FIELDS,
        **_FEED_TOTAL_FIELDS,
        **text(*FLAGS["tracan"]),
        **_FETCHED_AT_FIELD,
    },
    "cctv_raw": {
        **_HIGHWAY_COMMON_FIELDS,
        **_FEED_TOTAL_FIELDS,
        **text(*FLAGS["cctv"]),
        **_FETCHED_AT_FIELD,
    },
    "mlit_5m_raw": {
        **text("station_code", "time_code", *CLASS_COUNT_COLUMNS, "kind"),
        **_FETCHED_AT_FIELD,
    },
    "police_archives": {
        "archive_id": "bigint",
        **text("region_key", "year_month", "file_name"),
        **_FETCHED_AT_FIELD,
        "zip_bytes": "binary",
    },
    "api_payloads": {
        "response_id": "bigint",
        **text("kind", "region_key"),
        "obs_date": "date",
        **_FETCHED_AT_FIELD,
        "payload": "string",
    },
    "coord_rows": {
        "file_path": "string",
        "line_no": "bigint",
        **text("joho_gen_code", "station_no", "lon", "lat"),
    },
    "coord_files": {"file_path": "string", "file_bytes": "binary"},
    "census_sections": {
        "section_id": "bigint",
        "survey_year": "int",
        **POSITION,
        "weekday_volume_24h": "int",
    },
    "study_areas": {
        "area_id": "bigint",
        **dict.fromkeys(
            ("min_lon", "min_lat", "max_lon", "max_lat", "area_km2"), "double"
        ),
        "ring": "array<struct<lon:double,lat:double>>",
    },
    "road_links": {
        "link_id": "bigint",
        "junction_name": "string",
        "path": "array<struct<lon:double,lat:double>>",
    },
    "region_config": {
        **text("region_key", "roman", "pref_code"),
        "joho_gen_codes": "array<string>",
        "mlit_bbox": "array<double>",
    },
    "catalog_snapshots": {**_FETCHED_AT_FIELD, "catalog_json": "string"},
}

COUNTS: Schema = {
    "station_uid": "string",
    "ts": "timestamp_ntz",
    **text("interval", "direction", "vehicle_class"),
    "volume": "int",
    **text("quality", "source"),
}

HOURLY: Schema = {
    "station_uid": "string",
    "ts_hour": "timestamp_ntz",
    "volume_1h": "bigint",
    "n_obs": "bigint",
    **text("quality", "source"),
}

FIVE_MINUTE: Schema = {
    "station_uid": "string",
    "ts": "timestamp_ntz",
    "volume_total_5m": "bigint",
    **text("quality", "source"),
}

STATION_DAYS: Schema = {
    **text("source", "station_uid"),
    "obs_date": "date",
    "n_records": "bigint",
    "n_not_ok": "bigint",
    "volume": "bigint",
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
}

POLICE_STATIONS: Schema = {
    **text(
        "station_uid",
        "joho_gen_code",
        "station_no",
        "region_key",
        "name",
        "pref_code",
        "direction_hint",
    ),
    **text(*LINK_COLUMNS),
    "n_records": "bigint",
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
    "source": "string",
    **POSITION,
    "location_source": "string",
}

HIGHWAY_STATIONS: Schema = {
    **text(
        "station_uid",
        "source",
        "station_no",
        "pref_code",
        "road_class",
        "observer_type",
    ),
    **POSITION,
    "location_source": "string",
    "n_records": "bigint",
}

MASTER: Schema = {
    **text(
        "station_uid",
        "source",
        "name",
        "pref_code",
        "direction_hint",
        "road_class",
        "observer_type",
    ),
    **text(*LINK_COLUMNS),
    **POSITION,
    "location_source": "string",
}
