"""Write point tiles in the Mapbox Vector Tile format to one PMTiles (version 3) archive per licence.

Tiles are encoded entirely with column expressions. Each feature carries its own attribute values and indexes them
by its rank in the tile, so a tile is a short header followed by its features, and no row or task ever holds a whole
tile in memory. Leaf directories are built the same way, each covering a range of tiles. The only sequential work is
writing a root directory of bounded size and appending the encoded bytes. Tiles are stored uncompressed.
"""

from __future__ import annotations

import json
import math
import struct
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from roadtally import storage
from roadtally.functions.columns import named
from roadtally.operators.ranking import add_global_row_number, rank_within_groups
from roadtally.operators.tiles import LICENCES, TILE_EXTENT
from roadtally.operators.viewer import LAYER_PROPERTIES
from roadtally.runtime import materialize, new_scratch_path, scratch_scope, snapshot

LAYER_NAME = "stations"

_TILE_KEY = ("licence", "tile_id", "zoom", "x", "y")
_HEADER_FORMAT = "<7sB11Q6B4iB2i"
_UNCOMPRESSED, _VECTOR_TILE = 1, 1
_LEAVES, _TILES = 0, 1

# Limit the root directory to this many entries, because it must fit in the first 16 kB of the archive.
_ROOT_ENTRIES = 512
LEAF_ENTRIES = 4096


# These helpers build SQL that encodes bytes as hex strings, because Spark can concatenate arrays of strings.
def _varint_sql(number: str) -> str:
    last_index = f"CAST((length(bin({number})) - 1) DIV 7 AS INT)"
    octet = f"shiftright(bigint({number}), 7 * septet) & 127 | if(septet < {last_index}, 128, 0)"
    return f"array_join(transform(sequence(0, {last_index}), septet -> lpad(hex({octet}), 2, '0')), '')"


def _packed_varints_sql(numbers: str) -> str:
    return f"array_join(transform({numbers}, number -> {_varint_sql('number')}), '')"


def _protobuf_field_sql(number: int, content: str) -> str:
    """Return SQL that encodes a length-delimited Protocol Buffers field."""
    return f"transform(array({content}), body -> '{number << 3 | 2:02X}' || {_varint_sql('length(body) DIV 2')} || body)[0]"


def _encode_features(points: DataFrame) -> DataFrame:
    """Encode each point as ``data``: a layer feature followed by one value per property (unreferenced if null)."""
    n_values = len(LAYER_PROPERTIES)
    tags = ", ".join(
        f"if({name} IS NULL, array(), array({key_index}L, (rank - 1L) * {n_values} + {key_index}))"
        for key_index, name in enumerate(LAYER_PROPERTIES)
    )
    point_type = "'1801'"
    move_to = "array(9, 2 * px, 2 * py)"
    feature = _protobuf_field_sql(
        2,
        f"{_protobuf_field_sql(2, _packed_varints_sql(f'concat({tags})'))} || {point_type} || {_protobuf_field_sql(4, _packed_varints_sql(move_to))}",
    )
    value = _protobuf_field_sql(
        4, _protobuf_field_sql(1, "hex(coalesce(property, ''))")
    )
    values = f"array_join(transform(array({', '.join(LAYER_PROPERTIES)}), property -> {value}), '')"
    ranked = rank_within_groups(
        points.withColumn("tile", F.struct(*_TILE_KEY[:2])),
        "tile",
        ["station_uid"],
        "rank",
        "size",
    )
    return ranked.select(
        *_TILE_KEY, "rank", *named(data=f"unhex({feature} || {values})")
    )


def _build_tile_headers(features: DataFrame) -> DataFrame:
    """Return one row per tile with its layer header (``head``) and total ``length`` in bytes."""
    version = "'7802'"
    extent = f"'28' || {_varint_sql(str(TILE_EXTENT))}"
    keys = " || ".join(
        _protobuf_field_sql(3, f"hex('{name}')") for name in LAYER_PROPERTIES
    )
    layer = " || ".join(
        [version, _protobuf_field_sql(1, f"hex('{LAYER_NAME}')"), extent, keys]
    )
    return (
        features.groupBy(*_TILE_KEY)
        .agg(*named(n_stations="count(*)", body="sum(length(data))", layer=layer))
        .withColumn(
            "head",
            expr(
                f"unhex('1A' || {_varint_sql('length(layer) DIV 2 + body')} || layer)"
            ),
        )
        .select(*_TILE_KEY, "n_stations", "head", *named(length="length(head) + body"))
    )


def _encode_directories(
    entries: DataFrame, group: Sequence[str], run_length: int
) -> DataFrame:
    """Encode one directory (``data``) per ``group`` of contiguous entries: tiles, or leaves if ``run_length`` is 0."""
    preceding_rows = (
        Window.partitionBy("licence")
        .orderBy("tile_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    directory_values = f"""concat(
        array(bigint(size(entries))),
        transform(entries, (entry, i) -> entry.tile_id - coalesce(get(entries, i - 1).tile_id, 0)),
        array_repeat({run_length}L, size(entries)),
        entries.length,
        array(start + 1),
        array_repeat(0L, size(entries) - 1))"""
    sorted_entries = "sort_array(collect_list(struct(tile_id, length)))"
    return (
        entries.groupBy(*group)
        .agg(
            *named(
                entries=sorted_entries, tile_id="min(tile_id)", covered="sum(length)"
            )
        )
        .withColumn("start", coalesce(F.sum("covered").over(preceding_rows), lit(0)))
        .select(
            "licence",
            "tile_id",
            "covered",
            *named(data=f"unhex({_packed_varints_sql(directory_values)})"),
        )
    )


def _encode_archive_preamble(root: Row | None, zooms: range, metadata: bytes) -> bytes:
    """Encode the header, root directory and metadata that precede the leaf directories."""
    directory, leaf_bytes, tile_bytes, n_tiles = root or (b"\0", 0, 0, 0)
    sizes = [len(directory), len(metadata), leaf_bytes, tile_bytes]
    offsets_and_sizes = [
        n
        for pair in zip(
            accumulate(sizes, initial=struct.calcsize(_HEADER_FORMAT)), sizes
        )
        for n in pair
    ]
    bounds = (-180 * 10**7, -85 * 10**7, 180 * 10**7, 85 * 10**7)
    formats = (True, _UNCOMPRESSED, _UNCOMPRESSED, _VECTOR_TILE, zooms[0], zooms[-1])
    header = struct.pack(
        _HEADER_FORMAT,
        b"PMTiles",
        3,
        *offsets_and_sizes,
        *[n_tiles] * 3,
        *formats,
        *bounds,
        zooms[0],
        0,
        0,
    )
    return header + directory + metadata


def _spool_batches(
    folder: str, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch_index, batch in enumerate(batches):
        for licence, data in batch.groupby("licence")["data"]:
            spool_path = f"{folder}/{uuid.uuid4().hex}"
            storage.write_bytes(spool_path, b"".join(data))
            yield pd.DataFrame(
                [(licence, TaskContext.get().partitionId(), batch_index, spool_path)]
            )


def write_tile_archives(
    points: DataFrame, folder: str, zooms: range, attribution: Sequence[str] = ()
) -> DataFrame:
    """Write the output of ``assign_points_to_tiles`` to ``stations_<licence>.pmtiles``.

    Return one row per tile with its station count and size in bytes.
    """
    spark = points.sparkSession
    paths = {
        licence: f"{storage.qualify_path(spark, folder)}/{LAYER_NAME}_{licence}.pmtiles"
        for licence in LICENCES
    }
    layers = [{"id": LAYER_NAME, "fields": dict.fromkeys(LAYER_PROPERTIES, "String")}]
    metadata = json.dumps(
        {"attribution": " / ".join(attribution), "vector_layers": layers}
    ).encode()

    with scratch_scope(spark):
        features = snapshot(_encode_features(points))
        tiles = materialize(
            add_global_row_number(
                _build_tile_headers(features), _TILE_KEY[:2], "tile_no"
            )
        )
        tiles_per_leaf = max(
            LEAF_ENTRIES, math.ceil(tiles.count() / (_ROOT_ENTRIES - 1))
        )
        leaf_entries = tiles.withColumn("leaf", expr(f"tile_no DIV {tiles_per_leaf}"))
        leaves = snapshot(_encode_directories(leaf_entries, ["licence", "leaf"], 1))
        totals = tiles.groupBy("licence").agg(
            *named(tile_bytes="sum(length)", n_tiles="count(*)")
        )
        root_dirs = _encode_directories(
            leaves.select("*", *named(length="bigint(length(data))")), ["licence"], 0
        )
        root = F.struct("data", "covered", "tile_bytes", "n_tiles")
        roots = dict(
            root_dirs.join(totals, "licence").select("licence", root).collect()
        )
        preambles = {
            licence: _encode_archive_preamble(roots.get(licence), zooms, metadata)
            for licence in LICENCES
        }

        def assemble_archive(spool_files: pd.DataFrame) -> pd.DataFrame:
            licence = spool_files["licence"].iat[0]
            with storage.create_file(paths[licence]) as archive:
                archive.write(preambles[licence])
                for spool_path in spool_files.sort_values(["task", "place"])["spool"]:
                    archive.writelines(storage.read_chunks(spool_path))
            return spool_files[["licence"]].head(1)

        fragments = (
            leaves.selectExpr(
                "licence", f"{_LEAVES} AS section", "tile_id", "0 AS rank", "data"
            )
            .union(tiles.selectExpr("licence", f"{_TILES}", "tile_id", "0", "head"))
            .union(
                features.selectExpr("licence", f"{_TILES}", "tile_id", "rank", "data")
            )
            .orderBy("licence", "section", "tile_id", "rank")
        )
        write_spool_files = partial(_spool_batches, new_scratch_path(spark, "spools"))
        spool_files = fragments.mapInPandas(
            write_spool_files, "licence string, task int, place int, spool string"
        )
        spool_files.groupBy("licence").applyInPandas(
            assemble_archive, "licence string"
        ).collect()
    for licence in set(LICENCES) - set(roots):
        storage.write_bytes(paths[licence], preambles[licence])
    return tiles.select(
        "licence",
        "zoom",
        "x",
        "y",
        "tile_id",
        "n_stations",
        col("length").alias("n_bytes"),
    )
