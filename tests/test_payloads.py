"""Tests for payload parsing and the landing zone. The invalid documents are synthetic."""

from datetime import timedelta

import pytest
from py4j.protocol import Py4JJavaError

from skyledger.quality.drift import payload_schema_drift
from skyledger.sources import fetch
from skyledger.sources.landing import land_payloads, read_documents, read_landed
from skyledger.sources.payloads import (
    MINIMAL_DOCUMENT_SCHEMA,
    explode_payloads,
    parse_payloads,
    record_counts,
    split_valid,
)
from skyledger.sources.provider import Response
from skyledger.sources.records import flatten_records
from tests.builders import START, column, document, payloads
from tests.comparison import assert_same_rows

CITY = '"city":{"id":1,"name":"A"}'
VALID_PAYLOAD = "{" + CITY + ',"list":[]}'

EXPECTED_STATUSES = {
    VALID_PAYLOAD: "ok",
    f" \n{VALID_PAYLOAD}\n": "ok",
    "{" + CITY + ',"list":[NaN,1,null,[]],"seal":"x","unread":1}': "ok",
    '{"list":5,' + CITY + ',"list":[]}': "ok",
    '{"\\u0063ity":{"id":-1,"name":""},"list":[]}': "ok",
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    f"[{VALID_PAYLOAD}]": "malformed",
    VALID_PAYLOAD[:-1]: "malformed",
    VALID_PAYLOAD + " x": "malformed",
    VALID_PAYLOAD + VALID_PAYLOAD: "malformed",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}": "malformed",
    VALID_PAYLOAD + ',{"seal":0}]}': "malformed",
    VALID_PAYLOAD[:-1] + ",}": "malformed",
    VALID_PAYLOAD.replace('"', "'"): "malformed",
    VALID_PAYLOAD[:-1] + ',"unknown":[1 2]}': "malformed",
    VALID_PAYLOAD[:-1] + ',"unknown":"a\tb"}': "malformed",
    "{" + CITY + ',"list":[{"dt":01}]}': "malformed",
    "{}": "no_list",
    "{" + CITY + ',"LIST":[]}': "no_list",
    "{" + CITY + ',"list":null}': "no_list",
    "{" + CITY + ',"list":"[]"}': "no_list",
    "{" + CITY + ',"list":{"dt":1}}': "no_list",
    '{"list":[]}': "no_city",
    '{"list":[],"city":[{"id":1,"name":"A"}]}': "no_city",
    '{"list":[],"city":""}': "no_city",
    '{"list":[],"city":{}}': "bad_city",
    '{"list":[],"city":{"ID":1,"name":"A"}}': "bad_city",
    '{"list":[0],"city":{"ID":1,"name":"A"}}': "bad_city",
    '{"list":[],"city":{"id":"1","name":"A"}}': "bad_city",
    '{"list":[],"city":{"id":1.0,"name":"A"}}': "bad_city",
    '{"list":[],"city":{"id":true,"name":"A"}}': "bad_city",
    '{"list":[],"city":{"id":1,"name":2}}': "bad_city",
    '{"list":[],"city":{"id":1,"name":NaN}}': "bad_city",
}


def extract(spark, *entries: str):
    valid_df, _ = split_valid(
        parse_payloads(
            payloads(spark, ["{" + CITY + f',"list":[{",".join(entries)}]' + "}"])
        )
    )
    return flatten_records(explode_payloads(valid_df)).orderBy("list_index").collect()


def test_parse_status_is_same_for_full_and_minimal_schemas(spark):
    payloads_df = payloads(spark, list(EXPECTED_STATUSES))
    for parsed_df in (
        parse_payloads(payloads_df),
        parse_payloads(payloads_df, MINIMAL_DOCUMENT_SCHEMA),
    ):
        assert (
            dict(zip(EXPECTED_STATUSES, column(parsed_df, "verdict", "payload_id")))
            == EXPECTED_STATUSES
        )


def test_fetch_parse_and_schema_drift_accept_same_json_literals(spark):
    accepted = [
        "NaN",
        "Infinity",
        "-Infinity",
        '"+INF"',
        '"\\" -INF"',
        '[-1e+5,"+Infinity"]',
    ]
    literals = [*accepted, "+INF", "-INF", "+Infinity", "INF", "nan", '["\\\\",-INF]']
    bodies = [
        VALID_PAYLOAD[:-1] + f',"{i}":{literal}}}' for i, literal in enumerate(literals)
    ]
    expected = [literal in accepted for literal in literals]
    paths = column(payload_schema_drift(payloads(spark, bodies)), "json_path")
    statuses = column(parse_payloads(payloads(spark, bodies)), "verdict", "payload_id")
    assert [
        fetch._classify_response(Response(200, body))[0] == "ok" for body in bodies
    ] == expected
    assert [status == "ok" for status in statuses] == expected
    assert [str(i) in paths for i in range(len(literals))] == expected


def test_rejected_payloads_keep_their_body(spark):
    valid_df, rejected_df = split_valid(
        parse_payloads(payloads(spark, [VALID_PAYLOAD, "<html>"]))
    )
    assert column(valid_df, "payload_id") == [0]
    assert [(row.body, row.verdict) for row in rejected_df.collect()] == [
        ("<html>", "malformed")
    ]


@pytest.mark.parametrize(
    "bad",
    ['"12"', '"NaN"', '"Infinity"', "NaN", "true", "[1]", '{"a":1}', "null", '""'],
)
def test_invalid_number_nulls_only_that_field(spark, bad):
    first, second = extract(
        spark,
        '{"wind":{"deg":' + bad + ',"speed":2.5},"pop":1}',
        '{"wind":{"deg":1e1}}',
    )
    assert (first.wind_deg, first.wind_speed, first.pop, second.wind_deg) == (
        None,
        2.5,
        1.0,
        10.0,
    )


def test_condition_requires_string_in_first_weather_element(spark):
    weather_values = [
        '[{"main":"R\\u00e9"},{"main":"B"}]',
        "[]",
        '[null,{"main":"B"}]',
        '[{"main":5}]',
        '{"main":"B"}',
    ]
    rows = extract(
        spark, *('{"weather":' + weather + "}" for weather in weather_values)
    )
    assert [row.weather_main for row in rows] == ["Ré", None, None, None, None]


def test_distinguishes_quoted_strings_from_other_json_types(spark):
    values = ["12", "-1.5e3", "true", "false", "NaN", "-Infinity", "[1]", "{}"]
    names = [*values, *(f'"{value}"' for value in values)]
    parsed_df = parse_payloads(
        payloads(spark, [VALID_PAYLOAD.replace('"A"', name) for name in names])
    )
    assert column(parsed_df, "city.name", "payload_id") == [None] * len(values) + values


def test_record_counts_per_city_and_in_total(spark):
    valid_df, _ = split_valid(
        parse_payloads(payloads(spark, [document(1), document(1), document(2, (5.0,))]))
    )
    assert {row.city_id: row.records for row in record_counts(valid_df).collect()} == {
        1: 4,
        2: 1,
        None: 5,
    }


def test_landing_preserves_bodies_and_microsecond_precision(spark, tmp_path):
    payloads_df = payloads(
        spark,
        ['{\n"a":\r\n1}', None, "", " \\u00e9 é "],
        START + timedelta(microseconds=123456),
    )
    land_payloads(payloads_df, str(tmp_path / "landed"))
    assert_same_rows(read_landed(spark, str(tmp_path / "landed")), payloads_df)


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    payloads(spark, ["unfinished"]).write.json(str(tmp_path / "stopped"))
    with pytest.raises(FileNotFoundError):
        read_landed(spark, str(tmp_path))
    land_payloads(payloads(spark, [VALID_PAYLOAD]), str(tmp_path))
    assert column(read_landed(spark, str(tmp_path)), "body") == [VALID_PAYLOAD]


def test_corrupt_landing_file_fails_job(spark, tmp_path):
    land_payloads(payloads(spark, [VALID_PAYLOAD]), str(tmp_path))
    (batch_dir,) = tmp_path.iterdir()
    (batch_dir / "part.json").write_text('{"payload_id": 1, "bo')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_landed(spark, str(tmp_path)).collect()


def test_raw_documents_are_read_as_whole_files(spark, tmp_path):
    (tmp_path / "one.json").write_text(document(1).replace(",", ",\n"))
    (tmp_path / "two.json").write_text("{")
    parsed_df = parse_payloads(read_documents(spark, str(tmp_path), START))
    assert sorted(column(parsed_df, "verdict")) == ["malformed", "ok"]
