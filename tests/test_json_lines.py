"""Tests for strict JSON Lines parsing. All malformed lines are synthetic."""

import json
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from playmart.functions.json_text import parse_path
from playmart.operators.literals import create_literal_df
from playmart.schema import STAGING_SONGS, Table
from playmart.sources.json_lines import (
    parse_records,
    read_lines,
    read_path_mapping,
    require_valid_records,
)
from tests.samples import write_files

TABLE = Table(
    "sample",
    {"name": "string", "n": "int", "d": "decimal(18,5)"},
    max_lengths={"name": 20},
)


def parse(spark, lines, table=TABLE, paths=None):
    """Return each line's parsed values, error reason and error column, in input order."""
    lines_df = create_literal_df(
        spark, enumerate(lines), "line_no int, line_text string"
    )
    return [
        tuple(row[2:])
        for row in sorted(parse_records(lines_df, table, paths).collect())
    ]


def test_parses_valid_lines(spark):
    cases = {
        "{}": (None, None, None),
        ' \t{"name": "", "n": "", "d": "  "}\t ': ("", None, None),
        '{"name": null, "n": " +39 ", "d": " 1.5e2 "}': (None, 39, Decimal(150)),
        '{"Name": "x", "N": 1, "other": {"n": 2}}': (None, None, None),
        '{"name": " \\u00e9\\"\\\\ ", "n": -2147483648, "d": ".5"}': (
            ' é"\\ ',
            -(2**31),
            Decimal("0.5"),
        ),
        '{"name": "null", "n": "007", "d": "5."}': ("null", 7, Decimal(5)),
        '{"name": true, "d": 0.000005}': ("true", None, Decimal("0.00001")),
        '{"name": [1, 2.5], "d": -0.000005}': ("[1,2.5]", None, Decimal("-0.00001")),
        '{"name": 1.50, "d": 0.1234549999999999999999}': (
            "1.50",
            None,
            Decimal("0.12345"),
        ),
        '{"name": 1e400, "d": 1234567890123.123455}': (
            "1e400",
            None,
            Decimal("1234567890123.12346"),
        ),
        '{"name": "1\\": 2.5, ", "d": 1e-999999999}': ('1": 2.5, ', None, Decimal(0)),
        '{"n": 1, "n": 2, "d": "0e99", "_error": "x", "objects": 1}': (
            None,
            2,
            Decimal(0),
        ),
        json.dumps({"name": "\U0001f3b5" * 20}): ("\U0001f3b5" * 20, None, None),
    }
    assert parse(spark, cases) == [(*values, None, None) for values in cases.values()]


def test_blank_lines_are_skipped(spark):
    assert parse(spark, ["", "   "]) == []


def test_line_is_malformed_unless_single_json_object(spark):
    lines = [
        *[
            "\t",
            "text",
            "null",
            "12",
            '""',
            '[{"n": 1}]',
            "[]",
            "{",
            '{"name": "cut',
            '{"n": [1',
            'n": 1}',
        ],
        *[
            '{"n": 1}{"n": 2}',
            '{"n": 1},{"n": 2}',
            '{"n": 1} x',
            '{"n": 1}}',
            '{"n": 1}]}',
            '{"n": 1},',
        ],
        *[
            '{"n": 1}],"more":[{}',
            '{"n": 1,}',
            "{'n': 1}",
            "{n: 1}",
            '{"d": NaN}',
            '{"n": 01}',
            '{"n": +1}',
        ],
        *['{"name":"A"}],"objects":[{"name":"B"}', '],"objects":[{"name":"B"}'],
        *[
            '{"name": "a\tb"}',
            '{"other": "a\tb"}',
            '{"name": "\\x"}',
            '{"other": [1,]}',
            '{"n": 1 /* one */}',
        ],
    ]
    assert parse(spark, lines) == [(None, None, None, "malformed", None)] * len(lines)


def test_reports_first_invalid_column(spark):
    bad_integers = [
        "1.0",
        "1e2",
        '"1.5"',
        '"1 2"',
        '"1\\n"',
        '"\\t"',
        "2147483648",
        "true",
        "[]",
        '"\\u0661"',
    ]
    bad_decimals = [
        '"n/a"',
        '"1,5"',
        '"NaN"',
        '"1d"',
        '"."',
        "1e13",
        "9999999999999.999995",
        "1e400",
        "{}",
    ]
    cases = {
        **{
            f'{{"n": {value}, "d": "x"}}': ("bad_number", "n") for value in bad_integers
        },
        **{f'{{"d": {value}}}': ("bad_number", "d") for value in bad_decimals},
        json.dumps({"n": "x", "name": "y" * 21}): ("too_long", "name"),
    }
    assert [row[-2:] for row in parse(spark, cases)] == list(cases.values())


def load_in_python(line):
    """Parse a line against ``TABLE`` in pure Python, as a reference. Nested values are not supported."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        values = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=reject_constant
        )
        name, raw_int, raw_decimal = (values.get(key) for key in TABLE.columns)
    except (ValueError, AttributeError):
        return ("malformed", None)
    raw_int = (raw_int or "").strip(" ")
    raw_decimal = (raw_decimal or "").strip(" ")
    if name and len(name) > 20:
        return ("too_long", "name")
    if raw_int and not (
        re.fullmatch(r"[+-]?\d+", raw_int) and -(2**31) <= int(raw_int) < 2**31
    ):
        return ("bad_number", "n")
    if raw_decimal and not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", raw_decimal
    ):
        return ("bad_number", "d")
    context = Context(prec=99, traps=[])
    if raw_decimal and context.create_decimal(raw_decimal).copy_abs() >= Decimal(
        "9999999999999.999995"
    ):
        return ("bad_number", "d")
    rounded = (
        context.create_decimal(raw_decimal).quantize(Decimal("0.00001"), ROUND_HALF_UP)
        if raw_decimal
        else None
    )
    return (name, int(raw_int) if raw_int else None, rounded, None, None)


def test_fuzzed_lines_match_python_reference(spark):
    rng = random.Random(5)

    def random_number():
        digits = "".join(rng.choices("0459", k=5)) + rng.choice(
            ["", "5", "4" + "9" * 20, "5" + "0" * 20 + "1"]
        )
        return f"{rng.choice([0, -7, 42, 10**9, 10**12 + 1])}.{digits}{rng.choice(['', '', 'E1', 'e-2'])}"

    def random_line():
        name = rng.choice([random_number(), '"a 1.5"', '"2\\":3.5,"', "null"])
        text = f'{{"d":{random_number()},"name":{name},"n":{rng.choice([12, 2**31 - 1, json.dumps(" 3")])}}}'
        pos = rng.randrange(len(text) + 1)
        return rng.choice(
            [
                text,
                text[:pos] + text[pos + 1 :],
                text[:pos] + rng.choice('{}[]",: \\.-e') + text[pos:],
            ]
        )

    lines = [random_line() for _ in range(3000)]
    actual = [row[-2:] if row[-2] else row for row in parse(spark, lines)]
    assert dict(zip(lines, actual, strict=True)) == {
        line: load_in_python(line) for line in lines
    }


def test_json_paths_support_nesting_and_are_case_sensitive(spark):
    paths = {
        "lower": "$.year",
        "upper": "$['Year']",
        "dotted": "$['a.b']",
        "deep": "$.a['b'][1].c",
        "beyond": "$.a.b[7]",
        "into_text": "$.text.x",
        "invalid": "year",
    }
    table = Table("sample", dict.fromkeys([*paths, "unmapped"], "string"))
    line = '{"year": 1, "Year": 2, "a.b": "dot", "a": {"b": [{"c": 0}, {"c": 1.50}]}, "text": "{\\"x\\": 1}"}'
    assert parse(spark, [line], table, paths) == [
        ("1", "2", "dot", "1.50", None, None, None, None, None, None)
    ]


@pytest.mark.parametrize(
    "path", ["", "$", "a", "$.", "$..a", "$.*", "$[0]", "$['a'", "$.a[-1]", "$.a[b]"]
)
def test_invalid_paths(path):
    assert parse_path(path) is None


def test_timestamps_are_epoch_milliseconds_in_utc(spark):
    cases = {
        "1.7414868005E12": (datetime(2025, 3, 9, 2, 20, 0, 500_000), None, None),
        '" -1.5"': (datetime(1969, 12, 31, 23, 59, 59, 998_000), None, None),
        "253402300799999.4": (datetime(9999, 12, 31, 23, 59, 59, 999_000), None, None),
        "253402300799999.5": (None, "bad_number", "at"),
        "-62135596800001": (None, "bad_number", "at"),
        '""': (None, None, None),
    }
    lines = [f'{{"at": {value}}}' for value in cases]
    assert parse(spark, lines, Table("sample", {"at": "timestamp_ntz"})) == list(
        cases.values()
    )


def test_reads_folders_recursively_and_by_glob(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "songs/top.json": ["1"],
            "songs/a/b=c/d e+.json": ["2"],
            "songs-2/x": ["3"],
            "y": ["4"],
        },
    )
    path_by_line = {
        row.line_text: row.file_path
        for row in read_lines(spark, f"{tmp_path}/songs").collect()
    }
    assert path_by_line == {
        "1": f"file:{tmp_path}/songs/top.json",
        "2": f"file:{tmp_path}/songs/a/b=c/d e+.json",
    }
    assert {
        row.line_text for row in read_lines(spark, f"{tmp_path}/songs*").collect()
    } == {"1", "2", "3"}


def test_mapping_file_requires_one_path_per_column(spark, tmp_path):
    write_files(
        tmp_path, {"paths.json": [json.dumps({"jsonpaths": ["$.a", "$.b", "$.c"]})]}
    )
    assert read_path_mapping(spark, f"{tmp_path}/paths.json", TABLE) == {
        "name": "$.a",
        "n": "$.b",
        "d": "$.c",
    }
    with pytest.raises(ValueError, match="3 paths"):
        read_path_mapping(spark, f"{tmp_path}/paths.json", STAGING_SONGS)


def test_nested_values_preserve_numeric_literals(spark):
    nested_json = '{"a":1.50,"b":[12345678901234567890.5,"1.50",-1e400]}'
    assert (
        parse(spark, [f'{{"name": {nested_json}}}'], TABLE.without_limits())[0][0]
        == nested_json
    )


def test_strict_read_raises_on_invalid_line_even_for_count(spark, tmp_path):
    lines_df = read_lines(
        spark, write_files(tmp_path, {"1.json": ["{}", '{"n": "x"}']})
    )
    with pytest.raises(Exception, match="bad_number n in .*1.json"):
        require_valid_records(parse_records(lines_df, TABLE)).count()
