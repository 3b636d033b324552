"""Tests for reading folders of JSON Lines files."""

from __future__ import annotations

import gzip

import pytest
import zstandard

from tests.comparing import assert_rows

# Synthetic test data: lines that are not exactly one valid JSON object.
MALFORMED_LINES = [
    '{"id": 1',
    "plain",
    '[{"id": 1}]',
    "7",
    "null",
    '{"id": 1} x',
    '{"id":1}{"other":2}',
    "{'id': 1}",
]


def test_infers_nested_schema_from_all_lines(dataset):
    dataset.land(
        "a.json",
        '{"n": 1, "x": 1, "mixed": 7.0, "place": {"zone": 1}, "tags": [], "never": null}\n',
    )
    dataset.land(
        "b.json",
        '{"x": 0.5, "mixed": "a", "place": {"city": " \\u00e9"}, "tags": ["t"]}',
    )
    df = dataset.load_once()
    assert dict(df.dtypes) == {
        "n": "bigint",
        "x": "double",
        "mixed": "string",
        "place": "struct<city:string,zone:bigint>",
        "tags": "array<string>",
        "never": "string",
    }
    assert_rows(
        df.select("mixed", "place", "tags"),
        [("7.0", (None, 1), []), ("a", (" é", None), ["t"])],
    )


def test_malformed_line_yields_null_row_with_corrupt_record(dataset):
    dataset.land("a.json", "\n".join(['{"id": 5}', "", " \t", *MALFORMED_LINES]))
    assert dataset.load_once().columns == ["id"]
    assert_rows(
        dataset.bronze.select("id", "_corrupt_record"),
        [(5, None), *((None, line) for line in MALFORMED_LINES)],
    )


def test_line_resembling_parser_wrapper_does_not_corrupt_other_rows(dataset):
    # Synthetic test data: a line with an unmatched closing array bracket.
    dataset.land("a.json", '{"id": 5}\n{}],"items":[7\n')
    assert_rows(dataset.load_once(), [(5,), (None,)])


def test_merges_field_names_case_insensitively(dataset):
    dataset.land(
        "a.json", '{"id": 1, "at": {"City": "x"}}\n{"ID": 2.5, "at": {"city": "y"}}\n'
    )
    assert_rows(dataset.load_once().select("id", "at.city"), [(1.0, "x"), (2.5, "y")])


def test_stores_empty_objects_and_arrays_of_objects(dataset):
    dataset.land(
        "a.json", '{"empty": {}, "legs": [{"a.b": 1}, {"c d": [true]}, null]}\n'
    )
    assert_rows(dataset.load_once(), [("{}", [(1, None), (None, [True]), None])])


def test_reads_only_detected_format_regardless_of_compression(dataset):
    dataset.land("a.json.gz", gzip.compress(b'{"id": 1}\n'))
    dataset.land("b.ndjson.zst", zstandard.compress(b'{"id": 2}\n'))
    dataset.land("c.JSONL", '\N{ZERO WIDTH NO-BREAK SPACE}{"id": 3}\r\n')
    dataset.land("d.csv", "id\n4\n")
    assert_rows(dataset.load_once(), [(1,), (2,), (3,)])


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["1", "2.5"], [1.0, 2.5]),
        (["1", '"x"', "2.0"], ["1", "x", "2.0"]),
        (["null", "3"], [None, 3]),
        (["null", '{"a": 1}', '{"b": "x"}'], [None, (1, None), (None, "x")]),
        (["{}", '{"a": 1}'], [(None,), (1,)]),
        (["[]", "[1]", "[0.5]"], [[], [1.0], [0.5]]),
        (['{"a": 1}', '{"a": "x"}'], [("1",), ("x",)]),
        (['[{"a": 1}]', '[{"b": true}]'], [[(1, None)], [(None, True)]]),
        (['{"a": 1}', '"flat"'], ['{"a":1}', "flat"]),
    ],
)
def test_field_type_evolves_across_loads(dataset, values, expected):
    for i, value in enumerate(values):
        dataset.land(f"{i}.json", f'{{"n": {i}, "value": {value}}}\n')
        dataset.ingest()
    assert_rows(dataset.values(), enumerate(expected))
