"""Explicit schemas for the raw tables, used for streams, CSV files and empty tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _build_schema(*column_groups: tuple[str, DataType]) -> StructType:
    """Build a schema from groups of space-separated column names that share a data type."""
    return StructType(
        [
            StructField(name, data_type)
            for names, data_type in column_groups
            for name in names.split()
        ]
    )


PAYROLL_PLAYERS = _build_schema(
    ("player", _TEXT),
    ("age", _DOUBLE),
    ("service_time player_id contract info", _TEXT),
    ("aav salary", _DOUBLE),
    ("future_salaries contract_status team", _TEXT),
    ("season", _INT),
    ("source_file", _TEXT),
)

PAYROLL_OTHER_PAYMENTS = _build_schema(
    ("description", _TEXT),
    ("amount", _DOUBLE),
    ("future_amounts payment_type team", _TEXT),
    ("season", _INT),
    ("source_file", _TEXT),
)

PAYROLL_SUMMARY = _build_schema(
    ("team", _TEXT),
    ("season", _INT),
    ("luxury_tax_payroll_estimate", _DOUBLE),
    ("source_file", _TEXT),
)

DIM_TEAMS = _build_schema(("team_id team_name abbreviation league division", _TEXT))

PAYROLL_WORKBOOKS = _build_schema(
    ("file_path", _TEXT), ("modified_at", TimestampType()), ("file_bytes", BinaryType())
)

PAYROLL_DOWNLOADS = _build_schema(
    ("team", _TEXT),
    ("season", _INT),
    ("modified_at", TimestampType()),
    ("file_path", _TEXT),
)

REJECTED_FILES = _build_schema(
    ("file_path", _TEXT), ("modified_at", TimestampType()), ("reason error", _TEXT)
)

ASSERTION_RESULTS = _build_schema(
    ("model rule column_name", _TEXT), ("failures", _LONG)
)

LOAD_LOG = _build_schema(
    ("table_name file_name status", _TEXT),
    ("rows_parsed rows_loaded error_count", _LONG),
    ("first_error_message", _TEXT),
    ("last_load_time", TimestampType()),
)

_PLAYER_SEASON_FIELDS = (
    ("idfg", _LONG),
    ("name team", _TEXT),
    ("season age", _INT),
    ("age_rng", _TEXT),
)

# Both leaderboards end with contact and swing metrics, then usage, velocity and run value per pitch type,
# then usage, velocity and movement per pitch type from a second tracking system.
_TRACKING_FIELDS = (
    (
        "ev la maxev barrel_pct hardhit_pct o_swing_pct contact_pct swstr_pct o_swing_pct_sc",
        _DOUBLE,
    ),
    ("fb_pct_pitch fbv wfb", _DOUBLE),
    *(
        (f"{pitch}_pct {pitch}v w{pitch}", _DOUBLE)
        for pitch in "sl ct cb ch sf kn".split()
    ),
    *(
        (f"{pitch}_pct_sc v{pitch}_sc {pitch}_x_sc {pitch}_z_sc", _DOUBLE)
        for pitch in "fa ft fc fs fo si sl cu kc ep ch sc kn".split()
    ),
)

BATTING = _build_schema(
    *_PLAYER_SEASON_FIELDS,
    ("g ab pa h singles doubles triples hr rbi bb so hbp sb", _LONG),
    (
        "obp slg iso babip woba bb_pct k_pct bb_per_k fb_pct wrc_plus def_runs spd",
        _DOUBLE,
    ),
    ("war minus_wpa plus_wpa", _DOUBLE),
    ("dol", _TEXT),
    *_TRACKING_FIELDS,
)

PITCHING = _build_schema(
    *_PLAYER_SEASON_FIELDS,
    ("w l g gs sv tbf h er hr bb so", _LONG),
    ("ip era fip xfip whip k_per_9 bb_per_9 k_bb_pct fb_pct", _DOUBLE),
    ("era_minus fip_minus xfip_minus k_per_9_plus", _DOUBLE),
    ("war minus_wpa plus_wpa", _DOUBLE),
    ("dollars", _TEXT),
    *_TRACKING_FIELDS,
)

STATS_SCHEMAS = {"batting": BATTING, "pitching": PITCHING}

PAYROLL_SCHEMAS = {
    "payroll_players": PAYROLL_PLAYERS,
    "payroll_other_payments": PAYROLL_OTHER_PAYMENTS,
    "payroll_summary": PAYROLL_SUMMARY,
}

RAW_TABLES = {**PAYROLL_SCHEMAS, **STATS_SCHEMAS}
