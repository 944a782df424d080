"""Test ingestion of purchased coordinates. The files and coordinates are synthetic."""

from roadtally.lake import ALL_MONTHS_PARTITION
from roadtally.plans import exports
from roadtally.plans.acquisition import read_coordinate_files
from roadtally.plans.integration import build_station_master
from roadtally.plans.maintenance import apply_coordinate_delivery
from roadtally.plans.viewer import export_viewer_stations
from tests import plain
from tests.builders import (
    coordinate_row,
    highway_row,
    police_row,
    read_rows,
    write_tables,
)
from tests.compare import assert_rows, run_sql


def delivery(path, *lines):
    text = "\r\n".join(["版: 試験", "", "緯度,情報源コード,計測地点番号,経度", *lines])
    return {"file_path": path, "file_bytes": text.encode("cp932")}


def test_rows_match_reference_parser(spark, data_dir, lake, tmp_path):
    lines = (
        "35.5, 9001,01\u3000,\u3000139.5",
        "35.5,9001,2",
        '"35.6",,,不明',
        "緯度,情報源コード,計測地点番号,経度",
    )
    paths = (
        "a/b/c.csv",
        "_hidden/.x.csv",
        "../up.csv",
        "/a//b:c+d %41*[1].csv",
        "詳細版/.csv",
        "a/b/c.CSV",
    )
    unreadable_files = {
        "bad/bytes.csv": b"139.123\x81 ",
        "bad/header.csv": b"9001,1,139.123,35.5",
        "bad/null.csv": None,
    }
    files = read_rows(data_dir, "coord_files") + [
        delivery(path, *lines) for path in paths
    ]
    files += [
        {"file_path": path, "file_bytes": content}
        for path, content in unreadable_files.items()
    ]

    coordinates_df = read_coordinate_files(
        spark, write_tables(tmp_path, coord_files=files), lake.root
    )
    assert_rows(
        coordinates_df,
        [row for file in files for row in plain.parse_coordinate_rows(file)],
    )
    errors_df = lake.unreadable_coordinates.read().filter("file_path LIKE 'bad/%'")
    assert_rows(
        errors_df, zip(unreadable_files, ("bad_encoding", "no_header", "empty"))
    )

    read_coordinate_files(
        spark,
        write_tables(tmp_path, coord_files=map(delivery, unreadable_files)),
        lake.root,
    )
    assert lake.unreadable_coordinates.read().filter("file_path LIKE 'bad/%'").isEmpty()


def test_delivery_sets_updates_and_confirms_coordinates_but_never_clears_them(
    spark, lake, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        police_raw=[police_row(no=no) for no in "12345"],
        tracan_raw=[highway_row()],
        coord_rows=[coordinate_row(no, "139.1", "35.1", int(no)) for no in "234"],
        coord_files=[
            delivery(
                "order_2/a.csv",
                "35.9,9001,1,139.9",
                "35.1,9001,3,139.1",
                "35.2,9001,9,139.2",
            ),
            delivery(
                "order_3/a.csv",
                "35.8,9001,1,139.8",
                "35.2,9001,1,139.2",
                "35.2,9001,2,139.1",
                "35.2,9001,4,-",
            ),
        ],
    )
    expected = [
        ("police:9001:1", "police", 139.2, 35.2, "tmt_csv", "located"),
        ("police:9001:2", "police", 139.1, 35.2, "tmt_csv", "moved"),
        ("police:9001:3", "police", 139.1, 35.1, "tmt_csv", "confirmed"),
        ("police:9001:4", "police", 139.1, 35.1, "tmt_csv", "untouched"),
        ("police:9001:5", "police", None, None, "none", "untouched"),
        ("mlit:500", "mlit", 139.7001, 35.7001, "mlit_api", "untouched"),
    ]
    assert_rows(apply_coordinate_delivery(spark, data_dir, lake.root), expected)
    master_df = lake.read_master(ALL_MONTHS_PARTITION).select(
        "station_uid", "source", "lon", "lat", "location_source"
    )
    assert_rows(master_df, [row[:-1] for row in expected])
    unmatched_df = spark.read.parquet(f"{lake.root}/quarantine/orphan_coordinates")
    assert_rows(unmatched_df.select("station_uid"), [("police:9001:9",)])
    assert not {"lon", "lat"} & set(unmatched_df.columns)

    # Running an export or rebuilding the station master must not revert the updated coordinates.
    expected_coordinates = [(uid, lon, lat) for uid, _, lon, lat, *_ in expected if lon]
    for export in (
        exports.export_open_stations,
        exports.export_geoparquet,
        exports.export_vector_tiles,
    ):
        export(spark, data_dir, lake.root)
    for query in (
        exports.export_restricted_geojson,
        export_viewer_stations,
        build_station_master,
    ):
        assert_rows(
            query(spark, data_dir, lake.root)
            .select("station_uid", "lon", "lat")
            .dropna(),
            expected_coordinates,
        )


def test_full_delivery_matches_reference_update(spark, data_dir):
    rows = sorted(
        row
        for file in read_rows(data_dir, "coord_files")
        for row in plain.parse_coordinate_rows(file)
    )
    updates_by_uid = {
        uid: (lon, lat) for _, _, uid, lon, lat in rows if None not in (lon, lat)
    }
    master_rows = run_sql(data_dir, "FROM build_station_master").to_pylist()
    expected = [
        (
            row["station_uid"],
            *updates_by_uid.get(row["station_uid"], (row["lon"], row["lat"])),
        )
        for row in master_rows
    ]
    assert_rows(
        apply_coordinate_delivery(spark, data_dir).select("station_uid", "lon", "lat"),
        expected,
    )
