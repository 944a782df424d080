"""Test station exports by reading them back with tools independent of the writers."""

import itertools
import json
import math
import struct

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from roadtally.errors import LicenceConflict
from roadtally.jobs.export import GIS_PROPERTIES
from roadtally.operators.counts import add_missing_columns
from roadtally.operators.tiles import tile_id, assign_points_to_tiles
from roadtally.operators.viewer import LAYER_PROPERTIES
from roadtally.plans import exports, viewer
from roadtally.schemas import MASTER
from roadtally.sinks import vector_tiles
from tests.builders import frame, local_path, police_row, write_tables
from tests.compare import assert_rows, to_sorted_rows, run_sql


@pytest.fixture(scope="module")
def located(data_dir):
    return run_sql(
        data_dir, "SELECT * EXCLUDE (on_map) FROM located_stations ORDER BY station_uid"
    ).to_pylist()


@pytest.fixture
def folder(lake):
    return local_path(lake.months) / "year_month=all"


def feature(lon, lat, properties):
    return {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [lon, lat]},
        "properties": properties,
    }


def gis_features(stations):
    return [
        feature(row["lon"], row["lat"], {name: row[name] for name in GIS_PROPERTIES})
        for row in stations
    ]


def read_features(path):
    text = path.read_text(encoding="utf-8")
    assert json.loads(text)["type"] == "FeatureCollection" and "\\u" not in text
    return json.loads(text)["features"]


def test_open_exports_contain_only_highway_stations(
    spark, data_dir, located, lake, folder
):
    exports.export_open_stations(spark, data_dir, lake.root)
    assert read_features(folder / "stations_open.geojson") == gis_features(
        r for r in located if r["source"] == "mlit"
    )
    table = pq.read_table(folder / "dataset=stations_open", partitioning=None)
    assert table.column_names == list(MASTER)
    assert set(table["location_source"].to_pylist()) == {"mlit_api"}


def test_export_raises_when_target_partition_contains_mixed_licence_file(
    spark, lake, folder, tmp_path
):
    data_dir = write_tables(tmp_path, police_raw=[police_row()])
    other_month_dir = folder.with_name("year_month=202001")
    other_month_dir.mkdir(parents=True)
    (other_month_dir / "stations.geojson").write_text("{}")
    assert exports.export_open_stations(spark, data_dir, lake.root).count() == 0
    assert read_features(folder / "stations_open.geojson") == []

    (folder / "stations.geojson").write_text("{}")
    with pytest.raises(LicenceConflict, match="stations.geojson"):
        exports.export_open_stations(spark, data_dir, lake.root)
    assert (folder / "stations.geojson").exists()


def test_restricted_geojson_matches_station_master(
    spark, data_dir, located, lake, folder
):
    result_rows = to_sorted_rows(
        exports.export_restricted_geojson(spark, data_dir, lake.root)
    )
    assert read_features(folder / "stations_all_restricted.geojson") == gis_features(
        located
    )
    assert [json.loads(row[-1]) for row in result_rows] == gis_features(located)
    expected = [
        (row["station_uid"], row["lon"], row["lat"], row["source"] == "police")
        for row in located
    ]
    assert [row[:-1] for row in result_rows] == expected


def test_viewer_layer_is_compact_and_numbered_in_file_order(
    spark, data_dir, located, lake, many_partitions
):
    result_rows = to_sorted_rows(
        viewer.export_viewer_stations(spark, data_dir, lake.root)
    )
    written_features = read_features(
        local_path(lake.viewer) / "all" / "stations.geojson"
    )
    assert [json.loads(row[-1]) for row in result_rows] == written_features
    assert len(result_rows) == len(located)
    for index, (station, (uid, feature_no, lon, lat, n_properties, _)) in enumerate(
        zip(located, result_rows)
    ):
        properties = {
            name: station[name]
            for name in LAYER_PROPERTIES
            if station[name] is not None
        }
        assert (uid, feature_no, n_properties) == (
            station["station_uid"],
            index,
            len(properties),
        )
        assert written_features[index] == feature(
            round(lon, 6), round(lat, 6), properties
        )
        assert (lon, lat) == pytest.approx(
            (station["lon"], station["lat"]), abs=5.0001e-7
        )


def test_geoparquet_preserves_exact_coordinates(spark, data_dir, located, lake, folder):
    exports.export_geoparquet(spark, data_dir, lake.root)
    result_df = exports.export_geoparquet(spark, data_dir, lake.root)
    expected = [
        (
            *map(row.get, result_df.columns[:-1]),
            struct.pack("<BIdd", 1, 1, row["lon"], row["lat"]).hex().upper(),
        )
        for row in located
    ]
    assert_rows(result_df, expected)
    assert ds.dataset(
        folder / "dataset=stations_all_restricted_geo"
    ).count_rows() == len(located)
    footers = [
        pq.read_metadata(path)
        for path in (folder / "dataset=stations_all_restricted_geo").rglob("*.parquet")
    ]
    assert footers
    for footer in footers:
        geo_metadata = json.loads(footer.metadata[b"geo"])
        assert geo_metadata["columns"][geo_metadata["primary_column"]] == {
            "encoding": "WKB",
            "geometry_types": ["Point"],
        }
        assert footer.row_group(0).column(0).compression == "ZSTD"


def read_varint(stream):
    value = 0
    for shift, byte in zip(itertools.count(0, 7), stream):
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value
    return None


def decode_varints(data):
    stream = iter(data)
    return list(iter(lambda: read_varint(stream), None))


def message(data):
    stream, fields = iter(data), {}
    while (tag := read_varint(stream)) is not None:
        value = read_varint(stream)
        fields.setdefault(tag >> 3, []).append(
            bytes(itertools.islice(stream, value)) if tag & 7 == 2 else value
        )
    return fields


def read_archive_tiles(content):
    """Return the tiles of a PMTiles archive, keyed by tile ID."""
    assert content[:8] == b"PMTiles\x03"
    root_offset, root_length, _, _, leaves_offset, _, tiles_offset, tiles_length = (
        struct.unpack_from("<8Q", content, 8)
    )
    assert (
        tiles_offset + tiles_length == len(content)
        and root_offset + root_length <= 16384
    )
    assert content[97:100] == bytes(
        [1, 1, 1]
    ), "uncompressed directories and vector tiles"

    def walk_directory(start, size):
        n_entries, *varints = decode_varints(content[start : start + size])
        end = None
        id_deltas, run_lengths, lengths, offsets = (
            varints[n_entries * i : n_entries * (i + 1)] for i in range(4)
        )
        for entry_tile_id, run_length, length, offset in zip(
            itertools.accumulate(id_deltas), run_lengths, lengths, offsets
        ):
            offset = offset - 1 if offset else end
            end = offset + length
            if run_length:
                yield entry_tile_id, content[tiles_offset + offset : tiles_offset + end]
            else:
                yield from walk_directory(leaves_offset + offset, length)

    return dict(walk_directory(root_offset, root_length))


def decode_tile_points(data, zoom, x, y):
    """Yield (properties, longitude, latitude) for each point in a vector tile."""
    layer = message(message(data)[3][0])
    values = [
        value[1][0].decode() if 1 in value else value[5][0]
        for value in map(message, layer[4])
    ]
    for point in map(message, layer[2]):
        tags, (_, zigzag_x, zigzag_y) = decode_varints(point[2][0]), decode_varints(
            point[4][0]
        )
        mercator_x, mercator_y = (
            (tile + offset / 2 / layer[5][0]) / 2**zoom
            for tile, offset in ((x, zigzag_x), (y, zigzag_y))
        )
        properties = {
            layer[3][key].decode(): values[value]
            for key, value in zip(tags[::2], tags[1::2])
        }
        yield properties, mercator_x * 360 - 180, math.degrees(
            math.atan(math.sinh(math.pi * (1 - 2 * mercator_y)))
        )


def test_tile_ids_follow_the_hilbert_curve(spark):
    tiles = [
        (0, 0, 0),
        (1, 0, 0),
        (1, 0, 1),
        (1, 1, 1),
        (1, 1, 0),
        (2, 0, 0),
        (12, 3423, 1763),
    ]
    id_rows = (
        frame(spark, tiles, zoom="int", x="int", y="int").select(tile_id()).collect()
    )
    assert [hilbert_id for (hilbert_id,) in id_rows] == [0, 1, 2, 3, 4, 5, 19078479]


def test_tile_archives_are_split_by_licence_and_contain_each_station_at_every_zoom(
    spark, data_dir, located, lake, folder, monkeypatch
):
    monkeypatch.setattr(vector_tiles, "LEAF_ENTRIES", 50)
    tile_rows = exports.export_vector_tiles(spark, data_dir, lake.root).collect()
    for licence, source in (("open", "mlit"), ("restricted", "police")):
        tiles = read_archive_tiles(
            (folder / f"stations_{licence}.pmtiles").read_bytes()
        )
        stations = {
            row["station_uid"]: row
            for row in located
            if row["source"] == source and abs(row["lat"]) <= 85
        }
        seen = []
        for tile in (tile for tile in tile_rows if tile.licence == licence):
            for properties, lon, lat in decode_tile_points(
                tiles.pop(tile.tile_id), tile.zoom, tile.x, tile.y
            ):
                station = stations[properties["station_uid"]]
                assert properties.get("name") == station["name"]
                assert (lon, lat) == pytest.approx(
                    (station["lon"], station["lat"]), abs=360 / 4096 / 2**tile.zoom
                )
                seen.append((station["station_uid"], tile.zoom))
        assert not tiles
        assert sorted(seen) == sorted(itertools.product(stations, range(15)))


def test_tile_with_thousands_of_stations_round_trips(spark, tmp_path, many_partitions):
    uids = [f"police:9001:{station_no:04d}" for station_no in range(5000)]
    stations_df = frame(
        spark,
        [(uid, 139.7, 35.7) for uid in uids],
        station_uid="string",
        lon="double",
        lat="double",
    )
    zooms = range(14, 15)
    (tile,) = vector_tiles.write_tile_archives(
        assign_points_to_tiles(add_missing_columns(stations_df, MASTER), zooms),
        tmp_path,
        zooms,
    ).collect()
    (data,) = read_archive_tiles(
        (tmp_path / "stations_restricted.pmtiles").read_bytes()
    ).values()
    assert [
        properties["station_uid"]
        for properties, _, _ in decode_tile_points(data, tile.zoom, tile.x, tile.y)
    ] == uids
    assert (tile.n_stations, tile.n_bytes) == (5000, len(data))
    assert read_archive_tiles((tmp_path / "stations_open.pmtiles").read_bytes()) == {}
