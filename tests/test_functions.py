import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct, transform

from tests.support.leaderboards import expected_column_names
from winledger.functions import csv_text, headers, metrics, text
from winledger.functions.file_names import parse_file_name_columns
from winledger.functions.formats import TIER_LABELS, format_label, format_number
from winledger.functions.future_years import parse_future_years
from winledger.functions.numbers import deterministic_sum
from winledger.operators.frames import literal_dataframe

spark_hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate_column_function(spark, function, values, data_type="string"):
    df = literal_dataframe(
        spark, list(enumerate(values)), f"position int, value {data_type}"
    )
    results = dict(df.select("position", function(col("value"))).collect())
    return [results[position] for position in range(len(values))]


def check(spark, function, cases, data_type="string"):
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


def test_parse_money_accepts_only_finite_numbers_with_optional_dollar_signs_and_commas(
    spark,
):
    valid = {
        "$1,250,000": 1_250_000,
        "-$500": -500,
        "1e6": 1e6,
        " $ 5.\t": 5,
        "+.5": 0.5,
    }
    invalid = [
        "FREE AGENT",
        "",
        " ",
        "($500)",
        "$1.5M",
        "12d",
        "nan",
        "inf",
        "1_000",
        "0x1F",
        "1e999",
        "1 000",
        "٣",
        None,
    ]
    check(spark, text.parse_money, valid | dict.fromkeys(invalid))


def test_clean_player_id_strips_spaces_and_one_float_suffix(spark):
    cases = {
        " 123.0 ": "123",
        "1.0.0": "1.0",
        "10": "10",
        "\t7": "\t7",
        "7.0\n": "7.0\n",
        ".0": None,
        " ": None,
    }
    check(spark, text.clean_player_id, cases)


def test_trim_space_runs_in_linear_time(spark):
    padded = "a" + " " * 500_000 + "b"
    assert evaluate_column_function(spark, text.trim_space, [f" {padded}\n"]) == [
        padded
    ]


def test_clean_cell_rejects_unknown_kind(spark):
    with pytest.raises(ValueError, match="Unknown kind"):
        text.clean_cell("value", "date")


def test_parses_team_and_season_from_file_name(spark):
    cases = {
        "Tin Geese-2024.xlsx": ("ok", "Tin Geese", 2024),
        "Tin_Geese_2024.xlsx": ("ok", "Tin", 2024),
        "2024-Owls-2025.xlsx": ("ok", "2024", 2024),
        " owls 12023 (1).xlsx": ("ok", " owls 12023 (1)", 2023),
        "Owls.xlsx": ("no_season", None, None),
        "-2024.xlsx": ("no_team", None, None),
        "Owls-2024.XLSX": ("ignored", None, None),
    }
    check(spark, lambda name: struct(*parse_file_name_columns(name).values()), cases)


def test_parse_future_years_separates_amounts_from_labels(spark):
    valid = {
        '{"2025": 1.5E6, "2026": "7", "2027": NaN, "2028": null}': {
            "2025": (1.5e6, None),
            "2026": (None, "7"),
        },
        '{"2025": "say \\": NaN, twice", "2026":NaN}': {
            "2025": (None, 'say ": NaN, twice')
        },
        '{"2025": true}': {"2025": (None, None)},
        '{"2025": NaN}': {},
    }
    invalid = [
        '{"2025": 1',
        '{"2025": 1}}',
        '{"2025": 1} x',
        "[1]",
        "NaN",
        '"text"',
        "",
        None,
    ]
    invalid += [
        '{"2025": 1}, "x": 2',
        '{"2025": 1}}, {"value": 2',
        '{"2025": 1}}]',
        '{"2025": 1}},{"end":0}]',
    ]
    check(spark, parse_future_years, valid | dict.fromkeys(invalid))


def test_war_tier_applies_integer_thresholds_to_unrounded_war(spark):
    cases = {
        -0.1: "replacement_or_worse",
        0.0: "scrub",
        1.4 - 0.4: "scrub",
        1.0: "role_player",
        5.9: "superstar",
    }
    check(spark, metrics.war_tier, cases | {6.0: "mvp_level", None: None}, "double")


def test_deterministic_sum_is_independent_of_partitioning(spark):
    df = spark.range(1, 1001).select((col("id") / 10).alias("wins"))
    assert {
        df.repartition(num_partitions).agg(deterministic_sum("wins")).first()[0]
        for num_partitions in (1, 7)
    } == {50050.0}


@spark_hypothesis_settings
@given(st.lists(st.integers(-(10**13), 10**13), min_size=50, max_size=100))
def test_deterministic_sum_matches_decimal_sum(spark, millionths):
    df = literal_dataframe(spark, [(n / 10**6,) for n in millionths], "value double")
    assert df.agg(deterministic_sum("value")).first()[0] == sum(millionths) / 10**6


def test_deterministic_sum_stays_exact_beyond_double_integer_precision(spark):
    amounts = [4e15] * 5 + [1.0] * 3 + [-4e15] * 5 + [0.25]
    df = literal_dataframe(
        spark, [(amount,) for amount in amounts], "value double"
    ).coalesce(1)
    assert df.agg(deterministic_sum("value")).first()[0] == 3.25


def test_deterministic_sum_does_not_overflow_on_extreme_values(spark):
    assert (
        literal_dataframe(spark, [(1e300,), (1.5,)], "value double")
        .agg(deterministic_sum("value"))
        .first()[0]
        == 1e300
    )


def test_format_label_passes_through_unknown_codes(spark):
    check(
        spark,
        lambda code: format_label(code, TIER_LABELS),
        {"all_star": "All-Star", "new": "new", None: None},
    )


@spark_hypothesis_settings
@given(st.lists(st.integers(-(10**7), 10**7), min_size=100, max_size=200))
def test_format_number_matches_python_rounding(spark, multipliers):
    numbers = [
        0.005,
        0.015,
        0.05,
        0.125,
        -0.04,
        0.5,
        1.5,
        2.5,
        2.675,
        *(n * 5 / 1000 for n in multipliers),
    ]
    styles = {
        "war": "{:.1f}",
        "era": "{:.2f}",
        "wrc_plus": "{:.0f}",
        "cost": "${:,.0f}",
    }
    formatted = evaluate_column_function(
        spark,
        lambda x: array(*(format_number(x, style) for style in styles)),
        numbers,
        "double",
    )
    assert formatted == [
        [pattern.format(number) for pattern in styles.values()] for number in numbers
    ]


def test_headers_are_normalized_to_unique_column_names(spark):
    raw_headers = [
        "K%",
        "wRC+",
        "-WPA",
        "+WPA",
        " K/9 ",
        "O-Swing% (sc)",
        "ERA",
        "ERA-",
        "a",
        "A",
        "a_2",
    ]
    names = evaluate_column_function(
        spark,
        lambda row: headers.column_names(row, lit("pitching")),
        [raw_headers],
        "array<string>",
    )
    assert names == [
        "k_pct wrc_plus minus_wpa plus_wpa k_per_9 o_swing_pct_sc era era_minus a a_2 a_2_2".split()
    ]


@spark_hypothesis_settings
@given(
    st.lists(
        st.lists(st.text("aB2_ -+%/()", max_size=4), max_size=8),
        min_size=30,
        max_size=40,
    )
)
def test_column_names_match_reference_implementation(spark, header_lines):
    names = evaluate_column_function(
        spark,
        lambda row: headers.column_names(row, lit("batting")),
        header_lines,
        "array<string>",
    )
    assert names == [expected_column_names(line, "batting") for line in header_lines]


@spark_hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a ,"\né', max_size=5), min_size=2, max_size=4),
        min_size=30,
        max_size=40,
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_csv_text_round_trip(spark, rows, line_ending):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows(rows)
    (parsed_rows,) = evaluate_column_function(
        spark,
        lambda content: transform(csv_text.lines(content), csv_text.fields),
        [buffer.getvalue()],
    )
    assert [row for row in parsed_rows if row] == rows
