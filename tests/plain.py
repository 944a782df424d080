"""Pure Python reference implementations of the parsers and geometry functions, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import io
import math
import re
import zipfile
import zlib
from collections.abc import Hashable, Iterable, Iterator
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from roadtally.sources.archives import COLUMN_HEADERS

_NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


def count(text: str | None) -> int | None:
    text = (text or "").strip(" ")
    if not _NUMBER_PATTERN.fullmatch(text) or abs(float(text)) > 1e12:
        return None
    value = int(Decimal(text).quantize(Decimal(1), ROUND_HALF_UP)) if float(text) else 0
    return value if -(2**31) <= value < 2**31 else None


def number(text: str) -> float | None:
    return (
        float(text)
        if _NUMBER_PATTERN.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def _parse_time(pattern: str, text: str | None) -> datetime | None:
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return datetime(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_police_time(text: str | None) -> datetime | None:
    return _parse_time(r"(\d{4})/(\d\d?)/(\d\d?) (\d\d?):(\d\d?)", text)


def parse_highway_time(text: str | None) -> datetime | None:
    return _parse_time(r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)", text)


def cells(line: str) -> list[str]:
    return next(csv.reader([line]))


def records(text: str, line_separator: str = r"\r?\n") -> list[tuple[int, list[str]]]:
    return [
        (line_no, cells(line))
        for line_no, line in enumerate(re.split(line_separator, text), 1)
        if line
    ]


def read_archive(content: bytes | None) -> tuple[str, int | None, list[tuple]]:
    """Return an archive's validation status, number of data lines and parsed traffic counts."""
    if not content:
        return "empty", None, []
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        csv_names = [
            name for name in archive.namelist() if name.lower().endswith(".csv")
        ]
        if len(csv_names) != 1:
            return "csv_count", None, []
        lines = dict(records(archive.read(csv_names[0]).decode("cp932")))
    except (zipfile.BadZipFile, zlib.error):
        return "bad_zip", None, []
    except UnicodeDecodeError:
        return "bad_encoding", None, []
    header = lines.pop(1, [])
    if not set(COLUMN_HEADERS.values()) <= set(header):
        return "bad_header", None, []
    counts = []
    for line_no, fields in lines.items():
        row = dict(zip(header, fields))
        if (
            len(fields) == len(header)
            and row["情報源コード"]
            and row["計測地点番号"]
            and parse_police_time(row["時刻"])
        ):
            volume = count(row["断面交通量"])
            uid = f"police:{row['情報源コード']}:{row['計測地点番号']}"
            counts.append(
                (
                    line_no,
                    uid,
                    parse_police_time(row["時刻"]),
                    volume,
                    "missing" if volume is None else "ok",
                )
            )
    return "ok", len(lines), counts


def parse_payload_records(payload: str | None) -> list[tuple[int, list[str]]]:
    body = re.sub(r'(?s)\A"(.*)"\Z', r"\1", (payload or "").strip())
    lines = records(body, r"\\r\\n|\r?\n")
    if not lines or "ジオメトリ" not in lines[0][1]:
        return lines
    geometry_index = lines[0][1].index("ジオメトリ")
    parsed_records = []
    for line_no, fields in lines:
        if len(fields) > geometry_index:
            point_match = re.search(
                r"MULTIPOINT\s*\(\(\s*([0-9.]+)\s+([0-9.]+)\s*\)\)",
                fields.pop(geometry_index),
            )
            coordinates = list(point_match.groups()) if point_match else ["", ""]
            parsed_records.append(
                (
                    line_no,
                    fields + (coordinates if parsed_records else ["経度", "緯度"]),
                )
            )
    return parsed_records


def _get_vehicle_class(column: str) -> str | None:
    if "交通量" not in column or "自動車交通量" in column:
        return None
    class_by_keyword = {
        "判別不能": "unknown",
        "小型交通量": "small",
        "大型交通量": "large",
    }
    return next(
        (name for keyword, name in class_by_keyword.items() if keyword in column), None
    )


def parse_response_counts(response: dict) -> Iterator[tuple]:
    """Yield (response ID, line number, direction, vehicle class, station, time, volume, quality, source) per count."""
    (_, header), *lines = parse_payload_records(response["payload"]) or [(0, [])]
    for line_no, fields in lines:
        row = dict(zip(header, fields))
        station_code = row.get("常時観測点コード")
        ts = parse_highway_time(row.get("時間コード"))
        if len(fields) != len(header) or not station_code or not ts:
            continue
        for direction, prefix in (("up", "上り・"), ("down", "下り・")):
            flags = {
                prefix + "5分欠測処理フラグ": "partial_5m",
                "カメラプリセット位置": "camera_ng",
            }
            if response["kind"] == "tracan":
                flags = {prefix + "欠測": "missing", prefix + "停電": "power_outage"}
                flags |= {
                    prefix + "ループ異常": "sensor_ng",
                    prefix + "超音波異常": "sensor_ng",
                }
            reported_quality = next(
                (quality for flag, quality in flags.items() if row.get(flag) == "1"),
                "ok",
            )
            volumes = {
                _get_vehicle_class(column): count(value)
                for column, value in zip(header, fields)
                if column.startswith(prefix)
            }
            for vehicle_class, volume in volumes.items():
                if vehicle_class:
                    record_key = (
                        response["response_id"],
                        line_no,
                        direction,
                        vehicle_class,
                        f"mlit:{station_code}",
                        ts,
                    )
                    yield (
                        *record_key,
                        volume,
                        "missing" if volume is None else reported_quality,
                        f"mlit_{response['kind']}",
                    )


def parse_coordinate_rows(file: dict) -> Iterator[tuple]:
    try:
        lines = (
            records((file["file_bytes"] or b"").decode("cp932"))
            if file["file_path"].endswith(".csv")
            else []
        )
    except UnicodeDecodeError:
        return
    header = None
    for line_no, fields in lines:
        if header is None:
            header = (
                fields
                if {"情報源コード", "計測地点番号", "経度", "緯度"} <= set(fields)
                else None
            )
        elif len(fields) == len(header):
            row = {column: value.strip() for column, value in zip(header, fields)}
            uid = f"police:{row['情報源コード']}:{row['計測地点番号']}"
            yield file["file_path"], line_no, uid, number(row["経度"]), number(
                row["緯度"]
            )


def distance_m(lon: float, lat: float, other_lon: float, other_lat: float) -> float:
    lat_term = math.sin(math.radians(other_lat - lat) / 2) ** 2
    lon_term = math.sin(math.radians(other_lon - lon) / 2) ** 2
    haversine = (
        lat_term
        + math.cos(math.radians(lat)) * math.cos(math.radians(other_lat)) * lon_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1, haversine)))


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return {
        frozenset(component)
        for component in {
            id(component): component for component in components.values()
        }.values()
    }
