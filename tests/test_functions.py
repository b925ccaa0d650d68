import csv
import io
import itertools
import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import parse_utc
from viewtide.functions import (
    dates,
    delimited,
    documents,
    labels,
    numbers,
    text,
    videos,
)
from viewtide.functions.dates import Period


@pytest.fixture
def evaluate(spark):
    def apply(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()

    return apply


@pytest.fixture
def check(evaluate):
    def assert_outputs(function, expected, data_type="string"):
        assert (
            dict(zip(expected, evaluate(function, list(expected), data_type)))
            == expected
        )

    return assert_outputs


def test_parse_day_accepts_two_formats_and_rejects_invalid_dates(check):
    invalid = [
        "20260230",
        "2026-1-5",
        "1/5/2026",
        "2.03E+07",
        " 20260105",
        "20260105\n",
        "00000101",
        "２０２６０１０５",
        "",
        None,
    ]
    check(
        dates.parse_day,
        {"20260105": date(2026, 1, 5), "2024-02-29": date(2024, 2, 29)}
        | dict.fromkeys(invalid),
    )


def test_parse_spreadsheet_day(check):
    valid = dict.fromkeys(
        ["2023-05-12", "2023/5/12", "20230512", "5/12/2023", "5-12-2023"],
        date(2023, 5, 12),
    )
    check(
        dates.parse_spreadsheet_day,
        valid | dict.fromkeys(["2023-13-45", "5/12/23", "2023年5月", ""]),
    )
    check(
        lambda value: dates.parse_spreadsheet_day(value, day_first=True),
        {"5/12/2023": date(2023, 12, 5)},
    )


def test_parse_instant_applies_offset_and_defaults_to_utc(check):
    timestamps = [
        "2026-01-01T15:00:00Z",
        "2026-01-02T00:00:00+09:00",
        "2026-01-01 15:00:00",
    ]
    check(
        dates.parse_instant,
        dict.fromkeys(timestamps, parse_utc("2026-01-01 15:00"))
        | {"2026": None, "soon": None},
    )


def test_local_date_rolls_over_at_tokyo_midnight(check):
    before = parse_utc("2026-01-01 14:59:59")
    after = parse_utc("2026-01-01 15:00")
    in_dst_transition = parse_utc("2026-03-07 17:30")
    check(
        dates.local_date,
        {before: date(2026, 1, 1), after: date(2026, 1, 2), None: None},
        "timestamp",
    )
    check(
        dates.local_text,
        {in_dst_transition: "2026-03-08T02:30:00+09:00", None: None},
        "timestamp",
    )
    check(
        lambda value: dates.local_text(value, "America/St_Johns"),
        {after: "2026-01-01T11:30:00-03:30"},
        "timestamp",
    )


def test_week_numbers_do_not_wrap_when_the_year_starts_in_iso_week_53(check):
    weeks = {
        date(2027, 1, 1): 1,
        date(2027, 1, 3): 1,
        date(2027, 1, 4): 2,
        date(2027, 12, 31): 53,
    }
    check(lambda day: dates.week_number(day, 2027), weeks, "date")


def test_date_range_groups_consecutive_days_and_validates_bounds():
    assert Period.runs_of(date(2026, 1, day) for day in (5, 2, 4, 5)) == [
        Period.parse("2026-01-02..2026-01-02"),
        Period.parse("2026-01-04..2026-01-05"),
    ]
    with pytest.raises(ValueError, match="ends before"):
        Period.parse("2026-01-02..2026-01-01")


def test_parses_counts_from_strings(check):
    invalid = dict.fromkeys(["1,204", "hidden", "１２０", "1e3", "", "9" * 20, None])
    check(
        numbers.parse_integer, {"12": 12, "-3": -3, "123.0": None, " 1": None} | invalid
    )
    check(
        numbers.parse_whole_decimal,
        {" 123.0 ": 123, "+7": 7, "-3": -3, "1.5": None} | invalid,
    )
    check(numbers.parse_truncated_decimal, {"12.9": 12, " -7.9": -7} | invalid)


def test_percent_and_exact_percent_round_ties_differently(spark):
    pairs_df = spark.createDataFrame(
        [(1, 16), (3, 16), (-1, 16), (1, -16), (5, 0), (2**62, 2**62)],
        "a bigint, b bigint",
    )
    result = pairs_df.select(
        numbers.percent("a", "b"), numbers.exact_percent("a", "b")
    ).collect()
    assert result == [
        (6.2, 6.3),
        (18.8, 18.8),
        (-6.2, -6.3),
        (-6.2, -6.3),
        (None, None),
        (100.0, 100.0),
    ]


def test_text_cleaning_handles_unicode_whitespace(check):
    check(
        text.clean_text,
        {" a\r\n\N{IDEOGRAPHIC SPACE}b\t\N{NO-BREAK SPACE}": "a b", None: ""},
    )
    check(text.strip, {"\N{IDEOGRAPHIC SPACE} a  b\t": "a  b", "  ": ""})


def test_csv_cells_match_csv_module_on_all_short_lines(evaluate):
    lines = [
        "".join(chars)
        for size in range(7)
        for chars in itertools.product('a,"\\', repeat=size)
    ]
    assert evaluate(delimited.csv_cells, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_csv_lines_round_trip(evaluate):
    records = [
        ["a", "", 'say "hi"', "1,204", " padded ", "two\nlines"],
        ['x"' * 20_000, "long"],
    ]
    lines = evaluate(delimited.csv_line, records, "array<string>")
    assert [next(csv.reader(io.StringIO(line))) for line in lines] == records
    assert evaluate(delimited.csv_cells, lines) == records


def test_json_validation_requires_exactly_one_value(check):
    # The malformed documents are synthetic.
    malformed = [
        '{"a": 1} and more',
        '{"a": 1}{"a": 2}',
        '{"a": 1}]',
        '{"a": [1',
        "{'a': 1}",
        "1, 2",
        "<html>",
        "",
        None,
    ]
    malformed += [
        "{\"a\": ['b']}",
        '{"a": NaN}',
        '{"a": "raw\nbreak"}',
        '{"a": 1,}',
        '{"a": 1}, {}',
        '{"a": "\\x"}',
    ]
    objects = [' {"a": 1}\n', '{"a": 1, "a": {"b": 1, "b": 2}}']
    non_objects = ["[]", "[{}]", "null", "3", '"{}"']
    check(
        documents.is_json,
        dict.fromkeys(objects + non_objects, True) | dict.fromkeys(malformed, False),
    )
    check(
        documents.is_object,
        dict.fromkeys(objects, True) | dict.fromkeys(non_objects + malformed, False),
    )


def test_json_validation_rejects_spoofed_end_sentinels(check):
    # The spoofed documents are synthetic.
    sentinels = list(map(str, documents._END_SENTINELS))
    escaped = [
        "".join(f"\\u{ord(digit):04x}" for digit in sentinel) for sentinel in sentinels
    ]
    values = [
        *sentinels,
        *(f'"{sentinel}"' for sentinel in sentinels + escaped),
        *(f"{s[0]}.{s[1:]}e{len(s) - 1}" for s in sentinels),
    ]
    payloads = [
        *values,
        *(f'{{"{key}":{value}}}' for key in sentinels + escaped for value in values),
    ]
    payloads += ['"end of document"', '{"end of document":true}']
    prefixes = ["1", '{"a":[{}]}']
    suffixes = ["", "]", "] x", ",1"]
    spoofed = [
        f"{prefix},{payload}{suffix}"
        for prefix in prefixes
        for payload in payloads
        for suffix in suffixes
    ]
    valid = [f'{{"a":{payload}}}' for payload in payloads]
    for validator in (documents.is_json, documents.is_object):
        check(validator, dict.fromkeys(spoofed, False) | dict.fromkeys(valid, True))


def test_type_mismatch_does_not_affect_sibling_values(check):
    body = '{"items": [5, {"n": "7", "in": 1, "id": 2}, null, {"n": true, "id": "a", "id": "b", "in": {"x": "y"}}]}'
    items = [
        None,
        {"id": "2", "n": 7, "in": None},
        None,
        {"id": "b", "n": None, "in": {"x": "y"}},
    ]
    check(
        lambda value: documents.parse_json_object(
            value, "items: array<struct<id: string, n: int, in: struct<x: string>>>"
        ),
        {
            body: {"items": items},
            '{"items": {"id": "a"}}': {"items": None},
            f"{body}.": None,
        },
    )


def test_extract_json_elements_preserves_values(evaluate):
    values = [
        {"a'": "'b", "c": ['\\"', "$1", 1.5]},
        '{"not": "an object"}',
        "'",
        "[歌🎈]",
        7,
        True,
        None,
        [],
        "",
    ]
    (lines,) = evaluate(
        lambda value: documents.extract_json_elements(value, "key"),
        [json.dumps({"key": values}, indent=1)],
    )
    assert list(map(json.loads, lines)) == values and not any(
        "\n" in line for line in lines
    )


def test_parses_durations_and_classifies_video_types(check):
    check(
        videos.duration_seconds,
        {"PT1H30M15S": 5415, "P1DT2H": 7200, "P0D": 0, "": None, None: None},
    )
    check(
        lambda value: videos.duration_seconds(value, include_days=True),
        {"P1DT2H": 93600},
    )
    check(
        videos.classify_video_type,
        {60: "Shorts", 61: "Long-form", None: "Unknown"},
        "bigint",
    )


def test_extracts_video_id_from_watch_url(check):
    base_url = "https://music.video.example"
    id_by_path = {
        "/watch?v=a&t=3s": "a",
        "/watch?rv=x&v=b#top": "b",
        "/watch?v=c&v=d": "c",
        "/post/e?v=e": None,
    }
    check(
        videos.watched_video_id,
        {base_url + path: video_id for path, video_id in id_by_path.items()}
        | {None: None},
    )


def test_formats_gain_and_view_labels(check):
    check(
        labels.gain_label,
        {1204: "+1,204", 0: "+0", -7: "-7", 2**53 + 1: f"{2**53 + 1:+,}", None: "N/A"},
        "bigint",
    )
    views = [
        10_000,
        12_500,
        11_500,
        10_500,
        123_456_789,
        *range(10_500, 400_000, 1_000),
    ]
    check(
        labels.views_label,
        {9_999: "約9,999回", -5: "約-5回"}
        | {n: f"約{n / 10_000:.1f}万回" for n in views},
        "bigint",
    )
