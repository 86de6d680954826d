"""Tests for parsing text formats. All input lines, including malformed ones, are synthetic."""

import math
import random
import re

from pyspark.sql import functions as F

from shelfrank.functions.text import parse_labels, to_decimal, to_integer
from shelfrank.operators import parsing
from shelfrank.session import create_local_df
from tests.compare import assert_same_rows

PADDING_CHARS = "".join(map(chr, range(0x21)))


def create_lines_df(spark, texts, column="line"):
    return create_local_df(spark, [(text,) for text in texts], f"{column} string")


def test_numeric_parsing_matches_python_on_random_text(spark):
    rng = random.Random(3)
    alphabet = [*"0123456789" * 3, *"+-..eE", *" \t\x00\n\x7f\u00a0\ufeff\u0663dfx"]
    texts = {"".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(6_000)}
    texts |= {
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        "0" * 30 + "1",
        "1e308",
        "1e309",
        "NaN",
    }

    def build_expected_row(text):
        trimmed = text.strip(PADDING_CHARS)
        is_integer = (
            re.fullmatch(r"[+-]?[0-9]+", trimmed) and -(2**63) <= int(trimmed) < 2**63
        )
        is_decimal = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed
        )
        is_finite = is_decimal and math.isfinite(float(trimmed))
        return (
            text,
            int(trimmed) if is_integer else None,
            float(trimmed) if is_finite else None,
        )

    line_col = F.col("line")
    parsed_df = create_lines_df(spark, texts).select(
        line_col, to_integer(line_col), to_decimal(line_col)
    )
    assert_same_rows(parsed_df, map(build_expected_row, texts))


def test_rating_line_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        " +1 ,\t002,4.5e0,-7,extra": None,
        "": "too_few_fields",
        "x,y,z": "too_few_fields",
        ",,,": "bad_user_id",
        "\ufeff1,2,3,4": "bad_user_id",
        '1,"2",x,x': "bad_product_id",
        "1,2,Infinity,x": "bad_score",
        "1,2,3,4.0": "bad_ts",
    }
    parsed_df = parsing.parse_rating_lines(create_lines_df(spark, expected_reasons))
    assert dict(parsed_df.select("line", "reason").collect()) == expected_reasons
    assert_same_rows(
        parsing.filter_valid_rows(parsed_df).drop("line"), [(1, 2, 4.5, -7)]
    )


def test_product_fields_are_parsed_by_position(spark):
    lines = [
        '1^\t"Mug", red ^9^X^url^a|b^',
        "2^A^B^9^X^url^a^t",
        "3^n^c^e^u^c",
        "x^n^c^e^u^c^t",
    ]
    parsed_df = parsing.parse_product_lines(create_lines_df(spark, lines))
    assert_same_rows(
        parsing.filter_valid_rows(parsed_df).drop("line"),
        [(1, '"Mug", red', "url", "a|b", ""), (2, "A", "X", "url", "a")],
    )
    assert_same_rows(
        parsing.filter_rejected_rows(parsed_df).select("reason"),
        [("too_few_fields",), ("bad_product_id",)],
    )


def test_log_payload_is_extracted_between_first_and_second_markers(spark):
    expected_by_line = {
        "PRODUCT_RATING_PREFIX: a\nb\t": ("a\nb", None),
        "x PRODUCT_RATING_PREFIX:\u00a0a PRODUCT_RATING_PREFIX:b": ("\u00a0a", None),
        "x PRODUCT_RATING_PREFIX:": ("", "empty_payload"),
        "product_rating_prefix:a": (None, "no_marker"),
        None: (None, "no_marker"),
    }
    parsed_df = parsing.parse_log_lines(create_lines_df(spark, expected_by_line))
    assert {
        row.line: (row.message, row.reason) for row in parsed_df.collect()
    } == expected_by_line


def test_invalid_recent_entries_leave_position_gaps_and_unrecognized_keys_are_ignored(
    spark,
):
    entries = ["5:4", None, "6", " 5 : 2.5 :x", "7:1"]
    rows = [
        (key, entries)
        for key in ("userId:-9", "userId:09", "userid:9", "userId: 9", "uid:9")
    ]
    lists_df = create_local_df(spark, rows, "list_key string, entries array<string>")
    parsed_df = parsing.parse_recent_entries(lists_df, length=4)
    assert_same_rows(
        parsing.filter_valid_rows(parsed_df).drop("raw"),
        [(-9, 1, 5, 4.0), (-9, 4, 5, 2.5)],
    )
    assert_same_rows(
        parsing.filter_rejected_rows(parsed_df).select("pos", "reason"),
        [(2, "bad_product_id"), (3, "bad_score")],
    )


def test_labels_are_trimmed_deduplicated_and_case_sensitive(spark):
    lines_df = create_lines_df(spark, ["a| a\t||A|b"])
    assert lines_df.select(parse_labels(F.col("line"))).first()[0] == ["a", "A", "b"]
