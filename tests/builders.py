"""Builders for small test input tables. All stations, places and coordinates are synthetic."""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadtally.schemas import CLASS_COUNT_COLUMNS, INPUTS
from roadtally.sources.archives import COLUMN_HEADERS

FIRST_PUBLICATION = datetime(2026, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<struct<lon:double,lat:double>>": pa.list_(
        pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
    ),
}


def police_row(
    obs_time: str | None = "2026/01/05 08:00",
    volume: str | None = "10",
    no: str = "1",
    **cells,
) -> dict:
    return {
        "obs_time": obs_time,
        "joho_gen_code": "9001",
        "station_no": no,
        "station_name": "試験町１丁目東西",
        "volume": volume,
        "drm_mesh": "533945",
        "drm_link_kind": "2",
        "drm_link_no": no,
        "drm_dist_from_end": "5",
        "drm_version": "100",
        "region_key": "north",
        "published_at": FIRST_PUBLICATION,
        **cells,
    }


def police_hour(
    start: datetime, volume: int, no: str = "1", slots: int = 12, **cells
) -> list[dict]:
    timestamps = (start + timedelta(minutes=5 * slot) for slot in range(slots))
    return [
        police_row(f"{ts:%Y/%m/%d %H:%M}", str(volume), no, **cells)
        for ts in timestamps
    ]


def highway_row(
    time_code: str | None = "202601050800", volume: int = 10, code: str = "500", **cells
) -> dict:
    return {
        "station_code": code,
        "time_code": time_code,
        "road_type": "3",
        "pref_code": "01",
        "lon": "139.7001",
        "lat": "35.7001",
        "fetched_at": datetime(2026, 1, 6),
        **dict.fromkeys(CLASS_COUNT_COLUMNS, str(volume)),
        **cells,
    }


def coordinate_row(
    no: str, lon: str, lat: str, line_no: int = 3, file_path: str = "order_1/north.csv"
) -> dict:
    key = {"joho_gen_code": "9001", "station_no": no}
    return {"file_path": file_path, "line_no": line_no, **key, "lon": lon, "lat": lat}


def region(key: str, pref_code: str = "01") -> dict:
    bbox = [139.0, 35.0, 141.0, 37.0]
    return {
        "region_key": key,
        "roman": key,
        "pref_code": pref_code,
        "joho_gen_codes": ["9001"],
        "mlit_bbox": bbox,
    }


def build_zip(members: Mapping[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def police_archive(*rows: dict) -> bytes:
    """Build a ZIP archive of ``police_row`` records in the format the police publish."""
    lines = [
        COLUMN_HEADERS.values(),
        *([row[name] for name in COLUMN_HEADERS] for row in rows),
    ]
    return build_zip({"counts.csv": "\r\n".join(map(",".join, lines)).encode("cp932")})


def arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the input table ``name``, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in INPUTS[name].items()}
        ),
    )


def input_frame(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    return frame(
        spark,
        (tuple(row.get(column) for column in INPUTS[name]) for row in rows),
        **INPUTS[name],
    )


def frame(spark: SparkSession, rows: Iterable[tuple], /, **columns: str) -> DataFrame:
    """Create a DataFrame from ``rows`` with the given column types."""
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return spark.createDataFrame(
        table, ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def edge_case_rows() -> dict[str, list[dict]]:
    """Build rows with extreme volumes, unknown regions, off-grid and DST-gap times, ties and invalid polygons."""
    dst_gap_hour = datetime(2026, 3, 8, 2)
    monday = datetime(2026, 1, 5)
    hours = [monday + timedelta(hours=n) for n in range(30)]
    police = police_hour(dst_gap_hour, 2**31 - 1, "largest") + police_hour(
        monday, -(2**31), "smallest", region_key=""
    )
    police += police_hour(monday + timedelta(minutes=2), 4, "off grid")
    police += police_hour(monday, 5, "off grid", slots=3) * 2
    police += [police_row(volume=None, no="blank", station_name="𠮷")] * 2
    for n, hour in enumerate(hours):
        police += (
            police_hour(hour, n, "twin 1")
            + police_hour(hour, n, "twin 2")
            + police_hour(hour, 7, "flat")
        )
    tracan = [
        highway_row(f"{hour:%Y%m%d%H%M}", n, code)
        for n, hour in enumerate(hours)
        for code in ("a", "b")
    ]
    tracan += [
        highway_row("202603080200", 2**31 - 1, "a"),
        highway_row("202601052330", 1, "a", up_power="1"),
    ]
    cctv = [highway_row(f"{hour:%Y%m%d%H%M}", 0, "c") for hour in hours] + [
        highway_row("202603080200", 1, "a")
    ]
    coord_rows = [
        coordinate_row(no, "139.7001", "35.7001", n)
        for n, no in enumerate(("twin 1", "twin 2", "flat"))
    ]
    point = {"lon": 139.7001, "lat": 35.7001}
    bbox = {"min_lon": 139.7001, "min_lat": 35.0, "max_lon": 140.0, "max_lat": 35.7001}
    rings = (
        None,
        [point, point],
        [{"lon": 139.0, "lat": 35.0}, {"lon": 141.0, "lat": 35.0}, {"lat": 37.0}],
    )
    return {
        "police_raw": police,
        "tracan_raw": tracan,
        "cctv_raw": cctv,
        "mlit_5m_raw": [
            highway_row("202603080207", n, "a", kind=kind)
            for n in (1, 2)
            for kind in ("tracan", "cctv")
        ],
        "coord_rows": coord_rows,
        "census_sections": [
            {"section_id": -1, "survey_year": 2021, **point, "weekday_volume_24h": -5}
        ],
        "study_areas": [
            {"area_id": -n, **bbox, "ring": ring, "area_km2": 0.0}
            for n, ring in enumerate(rings, 1)
        ],
    }


def write_edge_case_copy(data_dir: str, folder: Path) -> str:
    """Copy the tables, adding ``edge_case_rows`` and injecting nulls, empty strings and duplicates into raw feeds."""
    rng = np.random.default_rng(7)
    extra_rows = edge_case_rows()
    for name, schema in INPUTS.items():
        table = pq.read_table(Path(data_dir, f"{name}.parquet"))
        table = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows.get(name, []), table.schema)]
        )
        if name.endswith("_raw"):
            row_indices = np.concatenate(
                [np.arange(len(table)), rng.choice(len(table), len(table) // 200)]
            )
            table = table.take(rng.permutation(row_indices))
            string_columns = {
                column for column, dtype in schema.items() if dtype == "string"
            }
            for column in sorted(string_columns - {"region_key", "kind"}):
                samples = rng.random(len(table))
                values = pc.if_else(
                    samples < 0.0004,
                    None,
                    pc.if_else(samples > 0.9998, "", table[column]),
                )
                table = table.set_column(
                    table.column_names.index(column), column, values
                )
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=40_000)
    return str(folder)


def stored_files(folder: str) -> dict[str, int]:
    """Map the relative path of every file under a lake directory to its modification time in nanoseconds."""
    root = local_path(folder)
    return {
        str(path.relative_to(root)): path.stat().st_mtime_ns
        for path in root.rglob("*")
        if path.is_file()
    }


def read_json(uri: str):
    content = local_path(uri).read_bytes()
    return json.loads(gzip.decompress(content) if uri.endswith(".gz") else content)


def local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))
