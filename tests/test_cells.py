"""Tests for trimming, parsing and hashing cell values. The malformed inputs are synthetic."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from quayside.datasets import SESSIONS, Dataset, ColumnType
from quayside.functions.cells import trim_to_null, parse_as_type
from quayside.functions.measures import DELAY_DAYS, SHIP_DAYS, to_money, rounded_ratio
from quayside.operators.normalize import normalize
from quayside.quality.fingerprints import fingerprints
from tests import by_hand
from tests.support import assert_rows, feed, create_df, settings

MARCH_4 = datetime(2018, 3, 4, 5, 6, 7)
EXAMPLES = {
    ColumnType.TEXT: {
        " a b\t": "a b",
        "\N{NO-BREAK SPACE}é\N{IDEOGRAPHIC SPACE}": "é",
        "\x1c~\x85": "~",
        "\N{ZERO WIDTH SPACE}": "\N{ZERO WIDTH SPACE}",
        "\x00": "\x00",
        "\r\n": None,
        "": None,
        None: None,
    },
    ColumnType.TIME: {
        "2018-03-04 05:06:07": MARCH_4,
        "2018-3-4 5:6:7": MARCH_4,
        "2018-03-04T05:06:07": MARCH_4,
        "2018-03-04t05:06:07": MARCH_4,
        "2018-03-04 \N{NO-BREAK SPACE}05:06:07": MARCH_4,
        "3/4/2018 5:06": MARCH_4.replace(second=0),
        "03/04/2018": datetime(2018, 3, 4),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "0001-01-01": datetime.min,
        **dict.fromkeys(
            ["2018-02-30", "13/04/2018", "3/4/18", "2018-03-04 05:06", "0000-01-01"]
        ),
        **dict.fromkeys(
            ["2018-03-04 05:06:07.5", "2018-03-04T05:06:07Z", "2018-03-04 24:00:00"]
        ),
        **dict.fromkeys(
            ["2018-03-04 05:06:60", "3/4/2018 5:06:07", "2018", "now", "٢٠١٨-03-04"]
        ),
    },
    ColumnType.FLOAT: {
        **{"10.50": 10.5, "7.": 7.0, ".5": 0.5, "+1e3": 1000.0, "1E1": 10.0},
        **{"inf": math.inf, "-INFINITY": -math.inf, "1e999": math.inf},
        **dict.fromkeys(
            ["nan", "1,5", "2f", "1d", "0x1p3", "1_000", ".", "1e", "+-1", "٣"]
        ),
    },
    ColumnType.INT: {
        **{
            "3.9": 3,
            "-3.9": -3,
            "1e3": 1000,
            "-0.5": 0,
            "2147483647.9": 2**31 - 1,
            "007": 7,
        },
        **dict.fromkeys(["2147483648", "-2147483649", "inf", "NaN", "1 2"]),
    },
    ColumnType.FLAG: {
        "TRUE": 1,
        " true": 1,
        "1": 1,
        "False": 0,
        "0": 0,
        "1.0": None,
        "yes": None,
    },
}


def _read(spark, cells, column_type):
    df = create_df(spark, "cell string", [(cell,) for cell in cells])
    df = df.selectExpr("cell", f"{trim_to_null('cell')} AS text")
    return df.selectExpr("cell", parse_as_type("text", column_type))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", ColumnType)
def test_parses_example_cells(spark, like_a_cluster, kind, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_rows(_read(spark, EXAMPLES[kind], kind), EXAMPLES[kind].items())


@st.composite
def near_misses(draw):
    """Mutate an example cell by replacing a short substring with random characters."""
    cell = draw(
        st.sampled_from([cell for cells in EXAMPLES.values() for cell in cells if cell])
    )
    start = draw(st.integers(0, len(cell)))
    replacement = draw(st.text("0123456789+-./:eETtZ \t\n\x01\N{EN SPACE}", max_size=3))
    return cell[:start] + replacement + cell[start + draw(st.integers(0, 3)) :]


@hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)
@given(cells=st.lists(near_misses(), min_size=300, max_size=300, unique=True))
def test_parsing_mutated_cells_matches_python_reference(spark, cells):
    for column_type in ColumnType:
        assert_rows(
            _read(spark, cells, column_type),
            [(c, by_hand.parse_cell(c, column_type)) for c in cells],
        )


def test_fingerprints_computes_all_five_hash_variants(spark, like_a_cluster):
    dataset = Dataset("sample", dict.fromkeys("xyz", ColumnType.TEXT))
    hash_inputs = [
        "a||b",
        " A|None|B",
        " A|None|B|2024-04-09 02:30:00",
        "x=A|y=|z=B|dv_load_timestamp=2024-04-09 02:30:00",
        " A|B",
    ]
    result = fingerprints(feed(spark, dataset, [(2, " A", None, "B")]), dataset)
    assert_rows(result, [(1, *(by_hand.md5([text]) for text in hash_inputs))])


def test_session_hashes_match_iff_values_are_equal(spark):
    def make_session(**cells):
        return (1, *(cells.get(column) for column in SESSIONS.columns))

    injected_fields = "|operating_systems=|browser=|region=|traffic_type=|visitor_type="
    sessions = [
        make_session(administrative="2", page_values="0", weekend="TRUE"),
        make_session(administrative="2.0", page_values="-0.0", weekend="1"),
        make_session(month=f"Jan{injected_fields}new", visitor_type="x"),
        make_session(month="Jan", visitor_type=f"new{injected_fields}x"),
    ]
    rows = (
        normalize(feed(spark, SESSIONS, sessions), SESSIONS).orderBy("row_id").collect()
    )
    assert rows[0].md5_hash == rows[1].md5_hash
    assert rows[2].md5_hash != rows[3].md5_hash


def test_to_money_rounds_shortest_decimal_representation(spark):
    amounts = {
        1.005: "1.01",
        -2.675: "-2.68",
        0.004: "0.00",
        1e12: None,
        -math.inf: None,
    }
    result = create_df(spark, "x double", [(x,) for x in amounts]).selectExpr(
        to_money("x")
    )
    assert_rows(
        result, [(rounded and Decimal(rounded),) for rounded in amounts.values()]
    )


def test_ratios_round_ties_away_from_zero(spark):
    ratios = [(201, 200), (-201, 200), (200, 3), (-1, 300), (1, 0)]
    pairs_df = create_df(spark, "a bigint, b bigint", ratios)
    expected = [(1.01,), (-1.01,), (66.67,), (0.0,), (None,)]
    assert [
        tuple(row) for row in pairs_df.selectExpr(rounded_ratio("a", "b")).collect()
    ] == expected


def test_calendar_days_differ_from_elapsed_days(spark, like_a_cluster):
    intervals = [
        (datetime(2024, 1, 1, 23), datetime(2024, 1, 2, 1)),
        (datetime(2024, 1, 3), datetime(2024, 1, 1, 12)),
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 45)),
    ]
    orders_df = create_df(
        spark, "order_date timestamp_ntz, delivered_date timestamp_ntz", intervals
    )
    orders_df = orders_df.selectExpr("*", "order_date AS estimated_time_delivery")
    assert_rows(orders_df.selectExpr(SHIP_DAYS, DELAY_DAYS), [(1, 0), (-2, -1), (1, 1)])
