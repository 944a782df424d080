"""Parse highway API responses and the plain CSV files they are landed as.

Column names, order and count vary between responses, so each response is parsed using its own header. Column
positions are resolved once per response with array functions, inside the task that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    posexplode,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from roadtally.functions.columns import named, evaluate_once
from roadtally.functions.text import LINE_END, csv_cells, csv_line, strip_whitespace
from roadtally.functions.times import day_code, days_of_month
from roadtally.operators import validation
from roadtally.operators.counts import highway_counts, highway_rows
from roadtally.operators.highway import DAY_END, DAY_START, NATIONAL_ROAD
from roadtally.schemas import CLASS_COUNT_COLUMNS, HIGHWAY_KINDS, VEHICLE_CLASSES, text
from roadtally.sources.files import scan_files

FOLDERS = ("year_month", "region_key", "kind", "obs_date")

# A file of this size or less cannot hold a header and a record.
TRIVIAL_FILE_BYTES = 10

# API header names, keyed by internal column name. Per-direction headers start with a direction prefix.
GEOMETRY_HEADER = "ジオメトリ"
STATION_COLUMNS = {
    "station_code": "常時観測点コード",
    "time_code": "時間コード",
    "road_type": "道路種別",
    "pref_code": "開発建設部／都道府県コード",
    "lon": "経度",
    "lat": "緯度",
}
DIRECTION_PREFIXES = {"up": "上り・", "down": "下り・"}
DIRECTION_FLAGS = {
    "tracan": {
        "missing": "欠測",
        "power": "停電",
        "loop": "ループ異常",
        "ultrasonic": "超音波異常",
    },
    "cctv": {"gap_flag": "5分欠測処理フラグ"},
}
CAMERA_PRESET_HEADER = "カメラプリセット位置"

# A count column's header contains COUNT_KEYWORD but not TOTAL_KEYWORD, which marks the feed's all-class total.
# The first matching entry in CLASS_KEYWORDS determines its vehicle class.
COUNT_KEYWORD = "交通量"
TOTAL_KEYWORD = "自動車交通量"
CLASS_KEYWORDS = {"unknown": "判別不能", "small": "小型交通量", "large": "大型交通量"}

_POINT_PATTERN = r"(?U)MULTIPOINT\s*\(\(\s*([0-9.]+)\s+([0-9.]+)\s*\)\)"
_ESCAPED_LINE_END = r"\\r\\n"


def plan_requests(
    regions: DataFrame, existing_responses: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Plan one request per region, device kind and day of ``months``, marking those already fetched as ``skip``."""
    request_keys = ["region_key", "kind", "obs_date"]
    return (
        regions.withColumn("year_month", explode(lit(list(months))))
        .withColumn("obs_date", explode(days_of_month("year_month")))
        .withColumn("kind", explode(lit(list(HIGHWAY_KINDS))))
        .join(
            existing_responses.groupBy(request_keys).agg(count("*").alias("n")),
            request_keys,
            "left",
        )
        .select(
            *request_keys,
            concat(day_code("obs_date"), lit(DAY_START)).alias("time_from"),
            concat(day_code("obs_date"), lit(DAY_END)).alias("time_to"),
            lit(NATIONAL_ROAD).alias("road_type"),
            *named(
                bbox="mlit_bbox",
                n_responses="coalesce(n, 0)",
                status="if(n > 0, 'skip', 'fetch')",
            ),
        )
    )


def unescape_payloads(payloads: DataFrame) -> DataFrame:
    """Replace each ``payload``, a quoted CSV string with escaped line endings, with a ``lines`` array."""
    body = expr("""if(body LIKE '"%"', substr(body, 2, length(body) - 2), body)""")
    return (
        payloads.withColumn("body", strip_whitespace("payload"))
        .withColumn(
            "lines", evaluate_once(split(body, f"{_ESCAPED_LINE_END}|{LINE_END}"))
        )
        .drop("payload", "body")
    )


def _with_header(files: DataFrame) -> DataFrame:
    """Parse the first non-empty line into ``header`` and add its line number as ``header_no``; drop empty files."""
    first_line = expr("get(array_remove(lines, ''), 0)")
    return (
        files.withColumn("first_line", evaluate_once(first_line))
        .filter("first_line IS NOT NULL")
        .withColumn("header_no", expr("array_position(lines, first_line)"))
        .withColumn("header", evaluate_once(csv_cells(col("first_line"))))
        .drop("first_line")
    )


def to_plain_csv(files: DataFrame) -> DataFrame:
    """Convert ``lines`` to CSV text in ``content``, replacing the geometry column with longitude and latitude.

    Dropped records become empty lines, so line numbers still match the original response.
    """
    geometry_index = col("geometry_at")

    def split_geometry(cells: Column, line_index: Column) -> Column:
        coord_values = array(
            *(
                regexp_extract(get(cells, geometry_index), _POINT_PATTERN, group)
                for group in (1, 2)
            )
        )
        coord_headers = lit([STATION_COLUMNS["lon"], STATION_COLUMNS["lat"]])
        coord_cells = when(line_index + 1 == col("header_no"), coord_headers).otherwise(
            coord_values
        )
        other_cells = F.filter(
            cells, lambda _, column_index: column_index != geometry_index
        )
        return when(geometry_index < 0, cells).when(
            size(cells) > geometry_index, concat(other_cells, coord_cells)
        )

    parsed_lines = transform("lines", lambda line: when(line != "", csv_cells(line)))
    output_lines = transform(transform(parsed_lines, split_geometry), csv_line)
    return (
        _with_header(files)
        .withColumn(
            "geometry_at",
            evaluate_once(array_position("header", GEOMETRY_HEADER).cast("int") - 1),
        )
        .withColumn("content", concat(array_join(output_lines, "\n", ""), lit("\n")))
        .drop("lines", "header", "header_no", "geometry_at")
    )


def landed_name() -> Column:
    """Build a response's file name from its ID and ``fetched_at``, such as ``17@2026-01-09T04_30_00.csv``."""
    return expr(
        "concat(response_id, '@', translate(string(fetched_at), ' :', 'T_'), '.csv')"
    )


def list_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the landed CSV files, partitioned by ``FOLDERS``. Their ``content`` is read only if used.

    If a file name does not follow ``landed_name``, the ID is a hash of the path and ``fetched_at`` is the mtime.
    """
    files = scan_files(
        spark, landing_dir, "*.csv", {**text(*FOLDERS), "obs_date": "date"}
    )
    id_sql, timestamp_sql = (
        rf"regexp_extract(path, r'/(-?[0-9]+)@([^/]+)\.csv\z', {group})"
        for group in (1, 2)
    )
    metadata_columns = named(
        response_id=f"coalesce(try_cast({id_sql} AS BIGINT), xxhash64(path))",
        fetched_at=f"""coalesce(
            try_cast(translate({timestamp_sql}, '_', ':') AS TIMESTAMP_NTZ), CAST(modificationTime AS TIMESTAMP_NTZ))""",
    )
    return files.select(*metadata_columns, *FOLDERS, "length", "content")


def newest_first() -> list[Column]:
    """Return the sort order used to deduplicate readings, with the latest record first."""
    return [desc(name) for name in ("fetched_at", "response_id", "line_no")]


def scan_landed_files(
    spark: SparkSession, landing_dir: str, larger_than_bytes: int = 0
) -> DataFrame:
    """Read landed files whose size exceeds ``larger_than_bytes``, splitting each into a ``lines`` array."""
    files = list_landed_files(spark, landing_dir).filter(
        col("length") > larger_than_bytes
    )
    return files.withColumn(
        "lines", evaluate_once(split(col("content").cast("string"), LINE_END))
    ).drop("length", "content")


def records(files: DataFrame) -> DataFrame:
    """Explode ``files`` into one row per non-empty line, with ``line_no``, ``line`` and its parsed ``cells``."""
    return (
        files.select("*", posexplode("lines").alias("line_no", "line"))
        .filter("line != ''")
        .withColumn("line_no", expr("line_no + 1L"))
        .withColumn("cells", evaluate_once(csv_cells(col("line"))))
        .drop("lines")
    )


def _column_positions() -> dict[str, str]:
    """Map each raw hourly column to a SQL expression for its index in ``header`` (negative or null if absent)."""

    def index_of(header_name: str) -> str:
        return f"CAST(array_position(header, '{header_name}') AS INT) - 1"

    class_cases = " ".join(
        f"WHEN contains(title, '{keyword}') THEN '{vehicle_class}'"
        for vehicle_class, keyword in CLASS_KEYWORDS.items()
    )
    is_count = (
        f"contains(title, '{COUNT_KEYWORD}') AND NOT contains(title, '{TOTAL_KEYWORD}')"
    )
    positions = {
        name: index_of(header_name) for name, header_name in STATION_COLUMNS.items()
    }
    for direction, prefix in DIRECTION_PREFIXES.items():
        for vehicle_class in VEHICLE_CLASSES:
            predicate = f"startswith(title, '{prefix}') AND {is_count} AND CASE {class_cases} END = '{vehicle_class}'"
            positions[f"{direction}_{vehicle_class}"] = (
                f"array_max(transform(header, (title, i) -> if({predicate}, i, -1)))"
            )
        for flag, header_name in DIRECTION_FLAGS["tracan"].items():
            positions[f"{direction}_{flag}"] = (
                f"if(kind = 'tracan', {index_of(prefix + header_name)}, NULL)"
            )
        for flag, header_name in DIRECTION_FLAGS["cctv"].items():
            positions[f"{direction}_{flag}"] = (
                f"if(kind != 'tracan', {index_of(prefix + header_name)}, NULL)"
            )
    positions["camera_preset"] = (
        f"if(kind != 'tracan', {index_of(CAMERA_PRESET_HEADER)}, NULL)"
    )
    return positions


def with_layout(files: DataFrame) -> DataFrame:
    """Add each file's column count (``width``), column positions (``at``) and count columns (``cells_found``)."""
    present_columns_sql = ", ".join(
        f"if(at.{column} >= 0, '{column}', NULL)" for column in CLASS_COUNT_COLUMNS
    )
    return (
        _with_header(files)
        .withColumn("at", evaluate_once(struct(*named(**_column_positions()))))
        .select(
            "*",
            *named(
                width="size(header)",
                cells_found=f"array_compact(array({present_columns_sql}))",
            ),
        )
        .drop("header")
    )


def parse_wide_lines(files: DataFrame) -> DataFrame:
    """Parse the data lines of ``with_layout`` output into the string columns of the raw hourly tables.

    ``fits_header`` is false when a line and its header have different cell counts.
    """
    parsed_columns = named(
        fits_header="size(cells) = width",
        **{name: f"get(cells, at.{name})" for name in _column_positions()},
    )
    return (
        records(files)
        .filter("line_no > header_no")
        .select("*", *parsed_columns)
        .drop("cells", "at", "width", "header_no")
    )


def parse_valid_rows(lines: DataFrame) -> DataFrame:
    """Convert ``parse_wide_lines`` output to typed highway rows, requiring ``fits_header``, a station and a time."""
    return highway_rows(lines.filter("fits_header"))


def find_rejected_lines(files: DataFrame) -> DataFrame:
    """Return invalid lines and headers without count columns from ``with_layout`` output, each with a ``verdict``."""
    rejected_lines = validation.with_verdict(
        parse_wide_lines(files), validation.HIGHWAY_RULES
    ).filter("verdict IS NOT NULL")
    header_columns = named(
        line_no="header_no",
        line="lines[int(header_no) - 1]",
        verdict="'no_count_column'",
    )
    rejected_headers = files.filter("size(cells_found) = 0").select(
        "response_id", "year_month", *header_columns
    )
    return rejected_lines.select(rejected_headers.columns).union(rejected_headers)


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse valid rows directly from raw responses that have a count column, without landing them."""
    return parse_valid_rows(
        parse_wide_lines(
            with_layout(unescape_payloads(payloads)).filter("size(cells_found) > 0")
        )
    )


def unpivot_response_counts(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot ``parse_valid_rows`` output to one row per direction and vehicle class present in its header."""
    counts = highway_counts(df, "cells_found", *extra_columns)
    return counts.filter(
        "array_contains(cells_found, concat(direction, '_', vehicle_class))"
    ).drop("cells_found")
