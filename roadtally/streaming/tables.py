"""Tables maintained by the streaming jobs. Those partitioned by ``ymd`` are rewritten per daily partition."""

from __future__ import annotations

from roadtally.lake import Lake
from roadtally.operators.highway import FAULT_KINDS
from roadtally.schemas import COUNTS, HOURLY, INPUTS, text
from roadtally.sinks.tables import Table
from roadtally.sinks.versioned import VersionedTable

_TIMESTAMP_TYPE = "timestamp_ntz"
_RUNNING_TOTALS_SCHEMA = {**HOURLY, "n_cells": "bigint"}


def police_hours(lake: Lake) -> VersionedTable:
    """Return the table of hourly police totals."""
    return lake.current("police_hours", _RUNNING_TOTALS_SCHEMA, ["ymd"])


def police_readings(lake: Lake) -> VersionedTable:
    """Return the table of deduplicated police readings."""
    schema = {name: COUNTS[name] for name in ("station_uid", "ts", "volume", "quality")}
    return lake.current("police_readings", schema, ["ymd"])


def landed_counts(lake: Lake) -> Table:
    """Return the table of long-format counts from all feeds."""
    return lake.table("current/counts", COUNTS, ["year_month", "source"])


def highway_hours(lake: Lake) -> VersionedTable:
    """Return the table of hourly highway totals, each with a reference to its source API record."""
    schema = {
        **text("source", "station_uid"),
        "ts": _TIMESTAMP_TYPE,
        **{name: HOURLY[name] for name in ("volume_1h", "n_obs", "quality")},
        "response_id": "bigint",
        "line_no": "bigint",
        "fetched_at": _TIMESTAMP_TYPE,
    }
    return lake.current("highway_hours", schema, ["ymd"])


def empty_responses(lake: Lake) -> VersionedTable:
    """Return the quarantine table of raw API responses that produced no counts."""
    return VersionedTable(
        lake.spark, f"{lake.root}/quarantine/empty_responses", INPUTS["api_payloads"]
    )


def station_status(lake: Lake) -> VersionedTable:
    """Return the table of each police station's latest reading and status."""
    schema = {
        "station_uid": "string",
        "last_ts": _TIMESTAMP_TYPE,
        "last_volume": "int",
        "last_traffic_ts": _TIMESTAMP_TYPE,
    }
    return lake.current("station_status", {**schema, "status": "string"})


def fault_episodes(lake: Lake) -> VersionedTable:
    """Return the table of fixed-counter fault episodes, partitioned by end date."""
    schema = {
        **text("station_uid", "direction"),
        "first_ts": _TIMESTAMP_TYPE,
        "last_ts": _TIMESTAMP_TYPE,
        "n_hours": "bigint",
    }
    return lake.current(
        "fault_episodes", {**schema, **dict.fromkeys(FAULT_KINDS, "boolean")}, ["ymd"]
    )


def faulty_times(lake: Lake) -> VersionedTable:
    """Return the table of fault timestamps already counted in ``fault_episodes``."""
    return lake.current(
        "faulty_times",
        {**text("station_uid", "direction"), "ts": _TIMESTAMP_TYPE},
        ["ymd"],
    )


def paired_station_hours(lake: Lake) -> VersionedTable:
    """Return the table of hourly totals for paired stations, regardless of quality."""
    return lake.current("paired_station_hours", _RUNNING_TOTALS_SCHEMA, ["ymd"])


def pair_hours(lake: Lake) -> VersionedTable:
    """Return the table of hours for which both stations in a pair have complete data."""
    schema = {
        **text("police_uid", "mlit_uid"),
        "ts_hour": _TIMESTAMP_TYPE,
        "police_volume": "bigint",
        "mlit_volume": "bigint",
    }
    return lake.current("pair_hours", schema, ["ymd"])
