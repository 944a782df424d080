"""Test landing and ingestion of highway API responses. Malformed payloads are synthetic."""

from datetime import date, datetime

import pytest

from roadtally.errors import MissingInput
from roadtally.jobs import load
from roadtally.plans.acquisition import ingest_mlit_files, land_api_payloads
from tests import plain
from tests.builders import (
    input_frame,
    local_path,
    read_rows,
    stored_files,
    write_tables,
)
from tests.compare import assert_rows

HEADER = "常時観測点コード,ジオメトリ,時間コード,上り・小型交通量,上り・自動車交通量,上り・小型交通量（再）,上り・停電"
LINES = [
    HEADER,
    "500,MULTIPOINT ((139.70 35.7)),202601080000,1,99,2,1",
    "",
    "500",
    "500,MULTIPOINT((\u3000139.70  35.7 )),202601080100,1,99",
    '"5""00",multipoint ((1 2)),202601080200,a"b,"1,024","",0',
    ",MULTIPOINT ((-1 2)),202601080300,1,99,2,0",
    "500,,202601082400,1,99,2,0",
]
ESCAPED_PAYLOAD = ' \n"' + "\\r\\n".join(LINES) + '"\u3000'
EDGE_CASE_PAYLOADS = [
    ESCAPED_PAYLOAD,
    "\r\n".join(LINES),
    '"\\r\\n' + ESCAPED_PAYLOAD[3:],
    None,
    "",
    '""',
    '"',
    "a,b",
    HEADER,
    'x\n""\n,',
]


def response(response_id, payload, kind="tracan"):
    request = {"kind": kind, "region_key": "north", "obs_date": date(2026, 1, 8)}
    return {
        "response_id": response_id,
        **request,
        "fetched_at": datetime(2026, 1, 9),
        "payload": payload,
    }


@pytest.fixture(scope="module")
def responses(data_dir):
    edge_cases = [
        response(-1 - index, payload)
        for index, payload in enumerate(EDGE_CASE_PAYLOADS)
    ]
    return [
        *read_rows(data_dir, "api_payloads"),
        *edge_cases,
        response(-99, ESCAPED_PAYLOAD, "cctv"),
    ]


def test_landed_records_match_reference_parser(spark, responses, tmp_path):
    expected = [
        (row["response_id"], *record)
        for row in responses
        for record in plain.parse_payload_records(row["payload"])
    ]
    assert_rows(
        land_api_payloads(spark, write_tables(tmp_path, api_payloads=responses)),
        expected,
    )


def test_counts_match_reference_parser(spark, responses, tmp_path):
    expected = [
        count for row in responses for count in plain.parse_response_counts(row)
    ]
    assert_rows(
        ingest_mlit_files(spark, write_tables(tmp_path, api_payloads=responses)),
        expected,
    )


def test_landing_and_ingestion_are_idempotent(spark, lake):
    assert (
        load.land_responses(
            lake, input_frame(spark, "api_payloads", [response(1, ESCAPED_PAYLOAD)])
        )
        == 1
    )
    files_before = stored_files(lake.landed_responses)
    filename = "1@2026-01-09T00_00_00.csv"
    assert list(files_before) == [
        f"year_month=202601/region_key=north/kind=tracan/obs_date=2026-01-08/{filename}"
    ]
    text = (local_path(lake.landed_responses) / next(iter(files_before))).read_text(
        encoding="utf-8"
    )
    assert text.splitlines()[1] == "500,202601080000,1,99,2,1,139.70,35.7"

    second_batch_df = input_frame(
        spark,
        "api_payloads",
        map(response, (1, 2, 3), ("changed", "a,b", "too busy now")),
    )
    assert load.land_responses(lake, second_batch_df) == 2
    assert files_before.items() < stored_files(lake.landed_responses).items()

    assert load.load_responses(lake) == [("202601",)]
    assert load.load_responses(lake) == []
    quarantined_df = spark.read.parquet(
        f"{lake.root}/quarantine/response_lines"
    ).select("line_no", "verdict")
    assert_rows(
        quarantined_df,
        [(1, "no_count_column"), (5, "bad_width"), (7, "no_station"), (8, "bad_time")],
    )
    stations_df = lake.responses.stations.read().select(
        "station_uid", "observer_type", "lon", "lat"
    )
    assert_rows(
        stations_df,
        [("mlit:500", "tracan", 139.7, 35.7), ('mlit:5"00', "tracan", None, None)],
    )


def test_ingesting_fails_without_any_count_column(spark, tmp_path):
    data_dir = write_tables(tmp_path, api_payloads=[response(1, '{"message": "busy"}')])
    with pytest.raises(MissingInput, match="count column"):
        ingest_mlit_files(spark, data_dir)
