"""Tests reports and analyses against hand-computed results for two teams over two seasons.

Player 2 has a duplicate row in 2024, player 3 is traded in 2024, player 4 leaves, and player 5 is paid $61M. The
market rate is (2 + 1 + 3) / 3 = $2M in 2023, and (5 + 1 + 1 + 1 + 3 + 61) / 6 = $12M in 2024.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.league import (
    bat,
    download,
    pay,
    make_payment_row,
    make_roster_workbook,
    summary,
    team,
)
from tests.support.tables import assert_same_rows, write_tables
from tests.support.workbooks import expected_sheet_rows
from winledger.domain import ARBITRATION, GUARANTEED, PRE_ARBITRATION, TAX_PAYMENTS
from winledger.registry import get_all_queries

INPUT_TABLES = {
    "payroll_players": [
        pay(
            "1",
            10e6,
            "Owls",
            2023,
            contract="3yr/$30M",
            future_salaries='{"2024": 1e7, "2026": "FREE AGENT"}',
        ),
        pay(
            "2",
            1e6,
            "Owls",
            2023,
            contract_status=PRE_ARBITRATION,
            future_salaries='{"2024": "ARB 1"}',
        ),
        pay(
            "3",
            6e6,
            "Geese",
            2023,
            contract="2yr/$9M",
            aav=4e6,
            future_salaries='{"2024": 5e6, "2025": "FREE AGENT"}',
        ),
        pay(
            "4",
            2e6,
            "Geese",
            2023,
            contract="2yr/$9M",
            future_salaries='{"2024": 7e6, "2025": "FREE AGENT"}',
        ),
        pay(
            "1",
            10e6,
            contract="3yr/$30M",
            aav=10.05e6,
            future_salaries='{"2025": 1e7, "2026": "FREE AGENT"}',
        ),
        *[pay("2", 4e6, contract_status=ARBITRATION)] * 2,
        pay("3", 3e6),
        pay("3", 1e6, "Geese"),
        pay("5", 61e6, "Geese", contract="15yr/$915M"),
    ],
    "batting": [
        *(bat(1, 5.0, 600, 2023, age=30), bat(1, 2.0, 600, age=31)),
        *(bat(2, 1.0, 300, 2023, age=24), bat(2, 4.0, 600, age=25)),
        *(bat(3, 2.0, 600, 2023, age=30), bat(3, 1.0, 200, age=31)),
        *(bat(4, -1.0, 600, 2023, age=35), bat(5, 1.0, 600, age=26)),
    ],
    "payroll_other_payments": [
        make_payment_row(5e5, season=2023, future_amounts='{"2024": -2e5}'),
        make_payment_row(1e6, season=2023, payment_type=TAX_PAYMENTS),
    ],
    "payroll_summary": [summary(12e6, season=2023), summary(13e6, season=2023)],
    "payroll_sheet_rows": expected_sheet_rows(
        [download("Geese-2024.xlsx", make_roster_workbook(2024, {3: 2e6, 6: 1e6}))]
    ),
    "dim_teams": [team("Owls"), team("Geese", "AL", "West")],
}

QUERY_OPTIONS = {"value_analysis": {"k": 3}, "efficiency_top_k": {"k": 2}}
EXPECTED_ROWS = {
    "value_analysis": [
        (2023, "bargain", 1, "2", "Player 2", "Owls", PRE_ARBITRATION, 1e6, 1, 1e6),
        (2023, "overpay", 1, "3", "Player 3", "Geese", GUARANTEED, 6e6, 2, -2e6),
        (2024, "bargain", 1, "2", "Player 2", "Owls", ARBITRATION, 4e6, 4, 44e6),
        (2024, "bargain", 2, "2", "Player 2", "Owls", ARBITRATION, 4e6, 4, 44e6),
        (2024, "bargain", 3, "1", "Player 1", "Owls", GUARANTEED, 10e6, 2, 14e6),
        (2024, "overpay", 1, "5", "Player 5", "Geese", GUARANTEED, 61e6, 1, -49e6),
    ],
    "efficiency_top_k": [
        ("best", 1, "Owls", 2023, 11e6, 6, 6 / 11, 2),
        ("best", 2, "Owls", 2024, 21e6, 11, 11 / 21, 2),
        ("worst", 1, "Geese", 2024, 62e6, 2, 2 / 62, 2),
        ("worst", 2, "Geese", 2023, 8e6, 1, 1 / 8, 2),
    ],
    # At age 30, player 1's WAR rate drops by 3 with weight 600, and player 3's rises by 1 with weight 300.
    "aging_curve": [("batting", 24, 1, 2, 2), ("batting", 30, 2, -5 / 3, 1 / 3)],
    "contract_terms": [
        ("15yr/$915M", 1, 15, 915e6, 61e6, 0),
        ("2yr/$9M", 2, 2, 9e6, 4.5e6, 1),
        ("3yr/$30M", 2, 3, 30e6, 10e6, 0),
    ],
    "future_obligations": [
        ("Geese", 2023, 2024, 2, 12e6, 0, 12e6),
        ("Owls", 2023, 2024, 1, 10e6, -2e5, 9.8e6),
        ("Owls", 2024, 2025, 1, 10e6, 0, 10e6),
    ],
    "free_agent_classes": [
        (2023, 2025, 2, 8e6, 1, "3"),
        (2023, 2026, 1, 10e6, 5, "1"),
        (2024, 2026, 1, 10e6, 2, "1"),
    ],
    "payroll_reconciliation": [
        ("Geese", 2023, 8e6, 0, 0, 8e6, None, None),
        ("Geese", 2024, 62e6, 0, 0, 62e6, None, None),
        ("Owls", 2023, 11e6, 5e5, 1e6, 12.5e6, 13e6, 5e5),
        ("Owls", 2024, 21e6, 0, 0, 21e6, None, None),
    ],
    "league_division_rollup": [
        ("division", 2023, "AL", "East", 1, 11e6, 6, 11e6 / 6, "Owls"),
        ("division", 2023, "AL", "West", 1, 8e6, 1, 8e6, "Geese"),
        ("league", 2023, "AL", "all", 2, 19e6, 7, 19e6 / 7, "Owls"),
        ("season", 2023, "all", "all", 2, 19e6, 7, 19e6 / 7, "Owls"),
        ("division", 2024, "AL", "East", 1, 21e6, 11, 21e6 / 11, "Owls"),
        ("division", 2024, "AL", "West", 1, 62e6, 2, 31e6, "Geese"),
        ("league", 2024, "AL", "all", 2, 83e6, 13, 83e6 / 13, "Owls"),
        ("season", 2024, "all", "all", 2, 83e6, 13, 83e6 / 13, "Owls"),
    ],
    "team_year_over_year": [
        ("Geese", 2023, 8e6, 1, None, None, 1, 1 / 8),
        ("Geese", 2024, 62e6, 2, 54e6, 1, 2, 3 / 70),
        ("Owls", 2023, 11e6, 6, None, None, 1, 6 / 11),
        ("Owls", 2024, 21e6, 11, 10e6, 5, 2, 17 / 32),
    ],
    "player_team_history": [
        ("1", "Owls", 2023, 2024, 20e6, 1, True),
        ("2", "Owls", 2023, 2024, 5e6, 1, True),
        ("3", "Geese", 2023, 2024, 7e6, 1, True),
        ("3", "Owls", 2024, 2024, 3e6, 2, True),
        ("4", "Geese", 2023, 2023, 2e6, 1, True),
        ("5", "Geese", 2024, 2024, 61e6, 1, True),
    ],
    "payroll_revision_diff": [
        ("Geese", 2024, "3", "salary_changed", 1e6, 2e6),
        ("Geese", 2024, "5", "removed", 61e6, None),
        ("Geese", 2024, "6", "added", None, 1e6),
    ],
    "arbitration_raises": [(PRE_ARBITRATION, "role_player", 1, 1e6, 3e6, 4, 0, 0, 0)],
    "commitment_outcomes": [
        (2024, "cut", 1, 5e6, 4e6),
        (2024, "paid", 1, 10e6, 10e6),
        (2024, "unpaid", 1, 7e6, 0),
        (2025, "unpaid", 1, 10e6, 0),
    ],
    "contract_length_returns": [
        (2, 2, 1, 8e6, 1, 0, 0, 8e6),
        (3, 2, 0, 20e6, 7, 0, 0, 20e6 / 7),
        (15, 1, 0, 61e6, 1, 1, 61e6, 61e6),
    ],
    # The Owls pay 75% of player 3's salary in 2024, so they are allocated 75% of that player's WAR.
    "corrected_team_value": [
        ("Geese", 2023, 2, 8e6, 1, 1 / 8, 1 / 8, 2, 2, 0),
        ("Geese", 2024, 2, 62e6, 1.25, 1.25 / 62, 2 / 62, 2, 2, 0),
        ("Owls", 2023, 2, 11e6, 6, 6 / 11, 6 / 11, 1, 1, 0),
        ("Owls", 2024, 3, 17e6, 6.75, 6.75 / 17, 11 / 21, 1, 1, 0),
    ],
    # Gini coefficient = sum of absolute pairwise salary differences / (player count * total payroll).
    "payroll_concentration": [
        ("Geese", 2023, 2, 8e6, 6 / 8, 4 / (2 * 8)),
        ("Geese", 2024, 2, 62e6, 61 / 62, 60 / (2 * 62)),
        ("Owls", 2023, 2, 11e6, 10 / 11, 9 / (2 * 11)),
        ("Owls", 2024, 3, 17e6, 10 / 17, (6 + 7 + 1) / (3 * 17)),
    ],
    "roster_turnover": [
        ("Geese", 2024, 1, 1, 1, 61e6, 2e6, 1, -1, 0.5),
        ("Owls", 2024, 2, 1, 0, 3e6, 0, 0.75, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    location = write_tables(tmp_path_factory.mktemp("worked"), **INPUT_TABLES)

    def run_query(name):
        return get_all_queries()[name](
            spark.newSession(), location, **QUERY_OPTIONS.get(name, {})
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in EXPECTED_ROWS}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(worked, name):
    result = worked[name].result()
    assert_same_rows(
        result.to_pylist(),
        [
            dict(zip(result.column_names, row, strict=True))
            for row in EXPECTED_ROWS[name]
        ],
    )
