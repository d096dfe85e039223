"""Tests for strict JSON and URI decoding. The malformed documents are synthetic test data."""

import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.functions import uri
from tallymill.operators.json_records import ingest_json
from tallymill.plans.elements import reply_by_type
from tallymill.stores.inventory import GUITAR_RECORD
from tests import by_hand
from tests.awkward_data import BROKEN_JSON, ESCAPES, JSON_VALUES, NUMBERS
from tests.helpers import assert_rows_equal, evaluate, create_df, records

STRING_ATOMS = ['"', "\\", "\\", " ", "u0022", "u005c", "u005C", "n", "a", "é"]


def assert_ingest_matches_reference(spark, bodies):
    documents = create_df(spark, "place bigint, body string", list(enumerate(bodies)))
    expected = [
        (n, body, *by_hand.parse_json_body(body, by_hand.GUITAR_FIELDS))
        for n, body in enumerate(bodies)
    ]
    assert_rows_equal(ingest_json(documents, F.col("body"), GUITAR_RECORD), expected)


def test_ingest_handles_every_json_type_in_every_position(spark):
    templates = [
        "@",
        '{"make": @, "model": "m"}',
        '{"make": "a", "model": "m", "quantity": @}',
        '{"make": "a", "model": "m", "other": @}',
        '{"make": "a", "other": {"model": @}}',
        '{"make": @, "model": "m", "make": "last"}',
        '{"make": "first", "model": "m", "make": @}',
        '{"make": "a", "model": "m"}@',
    ]
    values = JSON_VALUES + BROKEN_JSON
    assert_ingest_matches_reference(
        spark, [t.replace("@", v) for t in templates for v in values]
    )


def test_ingest_handles_truncation_and_single_character_corruption(spark):
    body = '{"make": "a\\"b", "x": [1, {"y": null}], "model": "", "quantity": -10}'
    positions = range(len(body) + 1)
    bodies = [body[:pos] for pos in positions] + [
        body[:pos] + body[pos + 1 :] for pos in positions
    ]
    bodies += [
        body[:pos] + char + body[pos:]
        for pos in positions
        for char in '{}[],:"\\ 0e.\n\0'
    ]
    assert_ingest_matches_reference(spark, bodies)


@given(
    st.lists(
        st.lists(st.sampled_from(STRING_ATOMS), max_size=8), min_size=200, max_size=300
    )
)
def test_ingest_handles_arbitrary_quotes_and_escapes(spark, contents):
    raw = [f'{{"make": "{"".join(atoms)}", "model": "m"}}' for atoms in contents]
    encoded = [json.dumps({"make": "".join(atoms), "model": "m"}) for atoms in contents]
    assert_ingest_matches_reference(spark, raw + encoded)


def test_replies_depend_on_payload_type(spark, data_dir):
    expected = []
    for element in records(data_dir, "stream_elements"):
        value = by_hand.parse_strict_json(element.payload)
        if type(value) is str:
            expected.append(
                (element.seq, element.stream_name, f"send back {value}", None)
            )
        elif type(value) is int and by_hand.fits_signed_int(value, 32):
            expected.append((element.seq, element.stream_name, None, 2 * value))
    assert_rows_equal(reply_by_type(spark, data_dir), expected)


def test_extracts_first_occurrence_of_query_parameter(spark):
    cases = {
        "/p": None,
        "/p?": None,
        "/p&id=1": None,
        "/p?xid=1&idx=2&ID=3&q=?id=4": None,
        "/p?id": "",
        "/p?id&id=2": "",
        "/p?a=\n&&id=1=2?3&id=4": "1=2?3",
    }
    actual = evaluate(
        spark, lambda text: uri.extract_raw_parameter(text, "id"), list(cases)
    )
    assert actual == list(cases.values())


def test_percent_decoding(spark):
    expected_query_values = [
        by_hand.unescape(text.replace("+", " ")) for text in ESCAPES
    ]
    assert evaluate(spark, uri.decode_query_value, ESCAPES) == expected_query_values
    assert evaluate(spark, uri.decode_path_segment, ESCAPES) == list(
        map(by_hand.unescape, ESCAPES)
    )


def test_integers_and_booleans_are_parsed_strictly(spark):
    texts = [*NUMBERS, " 1", "1\n"]
    for sql_type, bits in (("int", 32), ("bigint", 64)):
        parsed = evaluate(
            spark, lambda text, dtype=sql_type: uri.parse_integer(text, dtype), texts
        )
        assert parsed == [by_hand.parse_integer(text, bits) for text in texts]
    booleans = evaluate(
        spark, uri.parse_boolean, ["TRUE", "fAlse", "yes", "1", "t", " true", ""]
    )
    assert booleans == [True, False, None, None, None, None, None]
