"""Spatial joins implemented as equi-joins on grid cells, followed by an exact predicate.

Distance searches use cubic cells in earth-centred coordinates. A chord is never longer than the great-circle
distance, so no matches are missed, and high latitudes and the date line need no special handling.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from roadtally.functions.columns import named
from roadtally.functions.geo import to_cartesian, distance_m, is_located
from roadtally.operators.ranking import first_per_key, top_n_per_key
from roadtally.runtime import join_skewed_with_summary, materialize

AXES = ("x", "y", "z")

# Added to search bounds so that floating-point error cannot drop a candidate.
TOLERANCE_M = 0.001

# Cell sizes of the nested grids used for nearest-neighbour search, from about 2,000 km down to 12 cm.
_GRID_SCALE_FACTOR = 8.0
_GRID_CELL_SIZES_M = tuple(_GRID_SCALE_FACTOR**power for power in range(7, -2, -1))
_DENSE_CELL_THRESHOLD = 64

# Target number of points per salt bucket when dense cells are split.
POINTS_PER_SHARE = 256

# Boxes are indexed on grids of 4 ** level degrees; the finest is about 100 m.
_FINEST_BOX_LEVEL = -5


def prepare_right_side(points: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, ``other_lon`` and ``other_lat`` for the right side of ``join_within_radius``."""
    return points.select(*columns, *named(other_lon="lon", other_lat="lat"))


def pair_distance() -> Column:
    """Return the distance in metres between the two positions of a joined row."""
    return distance_m("lon", "lat", "other_lon", "other_lat")


def grid_cell(cell_size_m: Column | float) -> Column:
    """Return the cubic cell of the given size that contains the row's ``x``, ``y`` and ``z``."""
    return struct(*(floor(col(axis) / cell_size_m).alias(axis) for axis in AXES))


def bounding_box() -> list[Column]:
    """Return the aggregates ``min_x`` to ``max_z`` for the bounding box of a group's points."""
    return named(
        **{f"{agg}_{axis}": f"{agg}({axis})" for agg in ("min", "max") for axis in AXES}
    )


def min_distance_to_box() -> Column:
    """Return a lower bound on the distance in metres from the row's point to its ``bounding_box``."""
    squared_distance = " + ".join(
        f"pow(greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0D), 2)"
        for axis in AXES
    )
    return expr(f"sqrt({squared_distance}) - {TOLERANCE_M}D")


def _max_distance_to_box() -> Column:
    squared_distance = " + ".join(
        f"pow(greatest(max_{axis} - {axis}, {axis} - min_{axis}), 2)" for axis in AXES
    )
    return expr(f"sqrt({squared_distance})")


def _salt_dense_cells(
    left: DataFrame, right: DataFrame, cell: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt ``left`` rows in dense cells into ``_share`` buckets and replicate ``right`` rows to every bucket."""
    dense_cells = (
        left.groupBy(cell)
        .agg(ceil(count("*") / POINTS_PER_SHARE).alias("_shares"))
        .filter("_shares > 1")
    )
    dense_cells, n_buckets = materialize(dense_cells), coalesce("_shares", lit(1))
    left_salt = pmod(xxhash64(*left.columns), n_buckets)
    right_salt = explode(sequence(lit(0), n_buckets - 1))
    return tuple(
        df.join(dense_cells, cell, "left").withColumn("_share", salt).drop("_shares")
        for df, salt in ((left, left_salt), (right, right_salt))
    )


def join_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float,
    by: Sequence[str] = (),
    how: str = "inner",
    split_dense: bool = False,
) -> DataFrame:
    """Join ``points`` to ``targets`` (see ``prepare_right_side``) that are within ``radius_m`` and match on ``by``.

    Each target is replicated to the eight cells covering its search radius, so pass the smaller table as
    ``targets``. A point lies in one cell, so each pair appears once. ``how`` may also be a semi or anti join.
    The cost per cell is quadratic in its row count, which Spark's skew handling does not detect; with
    ``split_dense``, rows are first counted per cell and dense cells are salted across several tasks.
    """
    search_radius_m = radius_m + TOLERANCE_M
    cell_size_m = 2 * search_radius_m
    cell_columns = [f"_cell_{axis}" for axis in AXES]
    left = points.withColumns(
        {
            name: floor(value / cell_size_m)
            for name, value in zip(cell_columns, to_cartesian("lon", "lat").values())
        }
    )
    right = targets.withColumn("_corner", expr("explode(sequence(0, 7))")).withColumns(
        {
            name: floor((value - search_radius_m) / cell_size_m)
            + expr(f"getbit(_corner, {bit})")
            for bit, (name, value) in enumerate(
                zip(cell_columns, to_cartesian("other_lon", "other_lat").values())
            )
        }
    )
    if split_dense:
        left, right = _salt_dense_cells(left, right, [*by, *cell_columns])
        cell_columns.append("_share")
    join_keys = {name: f"_other_{name}" for name in (*by, *cell_columns)}
    keys_match = expr(
        " AND ".join(
            f"{left_key} = {right_key}" for left_key, right_key in join_keys.items()
        )
    )
    joined = left.join(
        right.withColumnsRenamed(join_keys),
        keys_match & (pair_distance() <= radius_m),
        how,
    )
    return joined.drop("_corner", *cell_columns, *join_keys.values())


def _prune_candidate_cells(candidates: DataFrame, k: int) -> DataFrame:
    """Keep, for each position, the cells that could contain one of its ``k`` nearest targets."""
    distance_window = Window.partitionBy("lon", "lat").orderBy("reach")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates.select(
            "lon",
            "lat",
            "cell",
            "n",
            min_distance_to_box().alias("gap"),
            _max_distance_to_box().alias("reach"),
        )
        .withColumn("assured", F.sum("n").over(distance_window))
        .withColumn(
            "bound",
            F.min(when(col("assured") >= k, col("reach"))).over(unbounded_window),
        )
        .filter("bound IS NULL OR gap <= bound")
        .select("lon", "lat", col("cell").alias("parent"))
    )


def find_k_nearest(points: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Join each point to its ``k`` nearest targets at any distance, adding ``near_rank``, ``nearest_uid``, ``dist_m``.

    Targets are aggregated on nested grids. The search runs from coarse to fine, pruning cells beyond a
    distance already known to contain ``k`` targets. Each point therefore visits a bounded number of cells
    per grid, whether it lies in a dense cluster or far from one, and the result is exact.
    """
    # Targets at the same position tie on distance, so only the k smallest ids there can be selected.
    targets = top_n_per_key(
        targets.select("station_uid", "lon", "lat"),
        ["lon", "lat"],
        ["station_uid"],
        k,
        "_rank",
    )
    targets = materialize(targets.withColumns(to_cartesian("lon", "lat")))
    cells = materialize(
        targets.withColumn("edge", explode(lit(list(_GRID_CELL_SIZES_M))))
        .groupBy(
            "edge",
            grid_cell(col("edge") * _GRID_SCALE_FACTOR).alias("parent"),
            grid_cell(col("edge")).alias("cell"),
        )
        .agg(count("*").alias("n"), *bounding_box())
    )
    max_count_by_cell_size = dict(cells.groupBy("edge").agg(F.max("n")).collect())

    # Parent cells of the coarsest grid are wider than the earth, so they are just the eight octants.
    octants = ", ".join(
        f"struct({x}L AS x, {y}L AS y, {z}L AS z)"
        for x, y, z in product((-1, 0), repeat=3)
    )
    frontier = (
        points.select("lon", "lat")
        .distinct()
        .withColumn("parent", expr(f"explode(array({octants}))"))
    )
    for cell_size_m in _GRID_CELL_SIZES_M:
        children = frontier.withColumns(to_cartesian("lon", "lat")).join(
            cells.filter(col("edge") == cell_size_m), "parent"
        )
        frontier = _prune_candidate_cells(children, k)
        if max_count_by_cell_size.get(cell_size_m, 0) <= _DENSE_CELL_THRESHOLD:
            break

    indexed_targets = prepare_right_side(
        targets,
        col("station_uid").alias("nearest_uid"),
        grid_cell(cell_size_m).alias("parent"),
    )
    distances = frontier.join(indexed_targets, "parent").select(
        "lon", "lat", "nearest_uid", pair_distance().alias("dist_m")
    )
    nearest = top_n_per_key(
        distances, ["lon", "lat"], ["dist_m", "nearest_uid"], k, "near_rank"
    )
    return join_skewed_with_summary(points, nearest, ["lon", "lat"])


def _has_dense_cells(targets: DataFrame, cell_size_m: float) -> bool:
    cell_counts = (
        targets.withColumns(to_cartesian("lon", "lat"))
        .groupBy(grid_cell(cell_size_m))
        .count()
    )
    return not cell_counts.filter(col("count") > _DENSE_CELL_THRESHOLD).isEmpty()


def find_nearest_within_radius(
    points: DataFrame, targets: DataFrame, radius_m: float, is_eligible: Column
) -> DataFrame:
    """Add the closest eligible target within ``radius_m`` as a ``nearest`` struct with its ``dist_m``, or nulls.

    Ties go to the smaller ``station_uid``. The search runs on distinct positions. If targets are dense, a
    position falls back to a full radius join only when its nearest target fails ``is_eligible``.
    """
    position_keys = ["lon", "lat"]
    unique_targets = materialize(first_per_key(targets, position_keys, ["station_uid"]))
    right = prepare_right_side(
        unique_targets,
        col("station_uid").alias("nearest_uid"),
        struct("*").alias("nearest"),
    )
    query_points = points.filter(is_located()).select(position_keys).distinct()
    if _has_dense_cells(unique_targets, radius_m):
        closest = (
            find_k_nearest(query_points, unique_targets, 1)
            .filter(col("dist_m") <= radius_m)
            .select(*position_keys, "nearest_uid")
        )
        closest = materialize(closest.join(right, "nearest_uid"))
        candidates = closest.unionByName(
            join_within_radius(
                closest.filter(~is_eligible).select(position_keys), right, radius_m
            )
        )
    else:
        candidates = join_within_radius(query_points, right, radius_m)
    distances = candidates.filter(is_eligible).select(
        *position_keys, "nearest", pair_distance().alias("dist_m")
    )
    nearest = first_per_key(distances, position_keys, ["dist_m", "nearest.station_uid"])
    located_points = join_skewed_with_summary(
        points.filter(is_located()), nearest, position_keys, "left"
    )
    return located_points.unionByName(
        points.filter(~is_located()), allowMissingColumns=True
    )


def join_bounding_boxes(points: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join ``points`` with every box (``min_lon`` to ``max_lat``) that contains them, edges included.

    Each box is indexed at the grid level matching its size, where it covers at most 25 cells, and each point
    is looked up once per level in use. Street blocks and whole regions can therefore be mixed freely.
    """

    def clamp_sql(degrees: str) -> str:
        return f"least(greatest({degrees}, -360D), 360D)"

    def build_cell_index_sql(degrees: str) -> str:
        return f"floor({clamp_sql(degrees)} / pow(4, _level))"

    extent = ", ".join(
        f"{clamp_sql(f'max_{axis}')} - {clamp_sql(f'min_{axis}')}"
        for axis in ("lon", "lat")
    )
    boxes = boxes.filter("min_lon <= max_lon AND min_lat <= max_lat").withColumn(
        "_level",
        expr(f"greatest(floor(log(4, greatest({extent}))), {_FINEST_BOX_LEVEL})"),
    )
    levels = [level for (level,) in boxes.select("_level").distinct().collect()]
    for axis in ("lon", "lat"):
        covered_indices = expr(
            f"explode(sequence({build_cell_index_sql(f'min_{axis}')}, {build_cell_index_sql(f'max_{axis}')}))"
        )
        boxes = boxes.withColumn(f"_{axis}_index", covered_indices)
    indexed_points = points.withColumn(
        "_level", explode(lit(levels).cast("array<bigint>"))
    ).select(
        "*",
        *named(
            _lon_index=build_cell_index_sql("lon"),
            _lat_index=build_cell_index_sql("lat"),
        ),
    )
    join_keys = ["_level", "_lon_index", "_lat_index"]
    is_inside_box = (
        "lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat"
    )
    return (
        indexed_points.join(boxes, join_keys)
        .filter(is_inside_box)
        .drop(*join_keys, "min_lon", "min_lat", "max_lon", "max_lat")
    )
