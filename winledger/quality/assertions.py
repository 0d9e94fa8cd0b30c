"""Data quality assertions for each model."""

from winledger import domain
from winledger.quality.rules import (
    AcceptedValues,
    GroupCounts,
    NotNull,
    Relationship,
    RowCount,
    Rule,
    Unique,
)


def _not_null_rules(*columns: str) -> list[Rule]:
    return [NotNull(column) for column in columns]


VALID_SEASON = AcceptedValues("season", domain.SEASONS)
VALID_CONTRACT_STATUS = AcceptedValues("contract_status", domain.CONTRACT_STATUSES)
VALID_PLAYER_TYPE = AcceptedValues("player_type", domain.PLAYER_TYPES)
VALID_WAR_TIER = AcceptedValues("war_tier", tuple(domain.WAR_TIERS))
VALID_TEAM_NAME = Relationship("team", "dim_teams", "team_name")
VALID_TEAM_CODE = Relationship(
    "team", "dim_teams", "abbreviation", domain.EXEMPT_TEAM_CODES
)
EXPECTED_TEAM_COUNT = RowCount(len(domain.LEAGUES) * domain.TEAMS_PER_LEAGUE)
EXPECTED_LEAGUE_SIZES = GroupCounts("league", domain.LEAGUES, domain.TEAMS_PER_LEAGUE)

_WORKBOOK_RULES = [*_not_null_rules("team", "season"), VALID_SEASON, VALID_TEAM_NAME]
_LEADERBOARD_RULES = [
    *_not_null_rules("player_id", "player_name", "team", "season"),
    Unique("player_id,season"),
    VALID_SEASON,
    VALID_TEAM_CODE,
]
_VALUATION_RULES = [
    *_not_null_rules("player_id", "team", "season", "salary", "total_war", "war_tier"),
    Unique("player_id,season,team"),
    VALID_PLAYER_TYPE,
    VALID_WAR_TIER,
    VALID_TEAM_NAME,
]

STAGING_ASSERTIONS = {
    "stg_payroll_players": [
        *_WORKBOOK_RULES,
        *_not_null_rules("player_id", "player_name", "contract_status"),
        VALID_CONTRACT_STATUS,
    ],
    "stg_payroll_other_payments": _WORKBOOK_RULES,
    "stg_payroll_summary": _WORKBOOK_RULES,
    "stg_batting": _LEADERBOARD_RULES,
    "stg_pitching": _LEADERBOARD_RULES,
}

MART_ASSERTIONS = {
    "dollars_per_war": [
        *_VALUATION_RULES,
        *_not_null_rules("player_name", "contract_status"),
        VALID_SEASON,
        VALID_CONTRACT_STATUS,
    ],
    "dollars_per_war_qualified": _VALUATION_RULES,
    "team_war_value": [
        *_not_null_rules("team", "season", "total_salary", "total_war", "roster_size"),
        Unique("team,season"),
        VALID_SEASON,
        VALID_TEAM_NAME,
    ],
    "dim_players": [
        *_not_null_rules("player_id", "player_name"),
        Unique("player_id"),
        VALID_PLAYER_TYPE,
    ],
}

SEED_ASSERTIONS = {
    "dim_teams": [
        *_not_null_rules("team_id", "team_name", "abbreviation", "league", "division"),
        Unique("team_id"),
        Unique("team_name"),
        Unique("abbreviation"),
        AcceptedValues("league", domain.LEAGUES),
        AcceptedValues("division", domain.DIVISIONS),
        EXPECTED_TEAM_COUNT,
        EXPECTED_LEAGUE_SIZES,
    ]
}

ALL_ASSERTIONS = {**STAGING_ASSERTIONS, **MART_ASSERTIONS, **SEED_ASSERTIONS}
