"""Catalog that resolves raw tables, staging views and marts by name."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from winledger import schemas
from winledger.operators.sizing import repartition_small_scan
from winledger.session import run_concurrently
from winledger.sources.scratch import materialize_scratch_table
from winledger.sources.store import Store, get_description_key
from winledger.sources.tables import Tables
from winledger.warehouse import players, staging, teams, valuations
from winledger.warehouse.descriptions import MART_DESCRIPTIONS, described


class Model(NamedTuple):
    """A model's build function, its input tables and the partition column of its materialized output."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    partition_by: str | None = None


_VALUATION_DEPENDENCIES = ("stg_payroll_players", "stg_batting", "stg_pitching")

STAGING_VIEWS = {
    "stg_payroll_players": Model(staging.stg_payroll_players, ("payroll_players",)),
    "stg_payroll_other_payments": Model(
        staging.stg_payroll_other_payments, ("payroll_other_payments",)
    ),
    "stg_payroll_summary": Model(staging.stg_payroll_summary, ("payroll_summary",)),
    "stg_batting": Model(staging.stg_batting, ("batting",)),
    "stg_pitching": Model(staging.stg_pitching, ("pitching",)),
}

# Listed in build order.
MARTS = {
    "dollars_per_war": Model(
        valuations.dollars_per_war, _VALUATION_DEPENDENCIES, "season"
    ),
    "dollars_per_war_qualified": Model(
        valuations.dollars_per_war_qualified, ("dollars_per_war",), "season"
    ),
    "team_war_value": Model(
        teams.team_war_value,
        ("qualified_valuations", "stg_payroll_summary", "dim_teams"),
        "season",
    ),
    "dim_players": Model(players.dim_players, ("valuations",)),
}

# For consumers that don't need the market rate: use the mart if already loaded or stored, else compute a cheaper model.
_SUBSTITUTE_MARTS = {
    "valuations": "dollars_per_war",
    "qualified_valuations": "dollars_per_war_qualified",
}

_MODELS = {
    **STAGING_VIEWS,
    **MARTS,
    "valuations": Model(valuations.plain_valuations, _VALUATION_DEPENDENCIES),
    "qualified_valuations": Model(
        valuations.dollars_per_war_qualified, ("valuations",)
    ),
    "player_seasons": Model(players.player_seasons, _VALUATION_DEPENDENCIES),
    "team_pay": Model(players.team_pay, ("stg_payroll_players",)),
    "team_shares": Model(players.team_shares, _VALUATION_DEPENDENCIES),
    "team_seasons": Model(teams.team_seasons, ("qualified_valuations", "dim_teams")),
}

# All table names that the catalog can resolve.
TABLE_NAMES = (*schemas.RAW_TABLES, "dim_teams", "load_log", *_MODELS)


class Warehouse:
    """Name-based access to the tables at a location, e.g. ``Warehouse(spark, location)["team_war_value"]``.

    The location is either a set of raw tables or the target of a warehouse build. Materialized marts are
    read from storage; everything else is computed from the raw tables.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.source = Tables(spark, location)
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        name = self._preferred(name)
        if name not in self._frames:
            self._frames[name] = self._find(name)
        return self._frames[name]

    def __setitem__(self, name: str, rows: DataFrame) -> None:
        """Override a table with ``rows`` for all models resolved afterwards."""
        self._frames[name] = rows

    def _is_at_hand(self, name: str) -> bool:
        return name in self._frames or self.is_stored(name)

    def _preferred(self, name: str) -> str:
        return (
            _SUBSTITUTE_MARTS[name]
            if name in _SUBSTITUTE_MARTS and self._is_at_hand(_SUBSTITUTE_MARTS[name])
            else name
        )

    def _find(self, name: str) -> DataFrame:
        if self.is_stored(name):
            return self.source.read(name)
        if name == "team_seasons" and self.is_stored("team_war_value"):
            return teams.extract_team_seasons(self["team_war_value"])
        return self.compute(name) if name in _MODELS else self.source.read(name)

    def is_stored(self, name: str) -> bool:
        return self.source.published.has(name)

    def compute(self, name: str, **options) -> DataFrame:
        """Compute a model from its inputs, even if it is materialized. ``options`` are passed to its build function."""
        model = _MODELS[name]
        return model.build(*self.tables(model.inputs).values(), **options)

    def materialize(self, name: str, store: Store, **options) -> DataFrame:
        """Overwrite a mart and its descriptions in ``store``, then use the stored table for SQL and downstream models."""
        mart_df = self.compute(name, **options)
        with store.update() as update:
            update.create(
                name, described(name, mart_df.schema), MARTS[name].partition_by
            )
            update.append(name, mart_df)
            update.notes[get_description_key(name)] = MART_DESCRIPTIONS[name]
        self[name] = update.read(name)
        self.publish_views([name])
        return self[name]

    def value_once(self, columns: Collection[str] = ()) -> "Warehouse":
        """Write valuations to a scratch table so that unmaterialized marts share one payroll-statistics join.

        Only the core valuation columns and ``columns`` are retained.
        """
        name = "dollars_per_war"
        required_columns = {*valuations.CORE_COLUMNS, *columns}
        if not self.is_stored(name):
            df = self["valuations"]
            df = df if required_columns.issubset(df.columns) else self[name]
            self[name] = materialize_scratch_table(
                df.select(
                    *(column for column in df.columns if column in required_columns)
                ),
                name,
            )
        return self

    def spread(self, name: str) -> "Warehouse":
        """Repartition a raw table with few files across all cores, ahead of a query that parses every row."""
        self[name] = repartition_small_scan(self[name])
        return self

    def _unread_raw_tables(self, name: str) -> set[str]:
        if self._is_at_hand(self._preferred(name)):
            return set()
        return (
            set().union(*map(self._unread_raw_tables, _MODELS[name].inputs))
            if name in _MODELS
            else {name}
        )

    def tables(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Return the requested tables by name, listing and opening their upstream raw tables concurrently."""
        unread_tables = sorted(set().union(*map(self._unread_raw_tables, names)))
        if len(unread_tables) > 1:
            self._frames.update(
                zip(
                    unread_tables,
                    run_concurrently(self.spark, self.source.read, unread_tables),
                )
            )
        return {name: self[name] for name in names}

    def publish_views(
        self, names: Collection[str] = (*STAGING_VIEWS, *MARTS, "dim_teams")
    ) -> None:
        """Register each table as a temp view of the same name in this session."""
        for name, df in self.tables(names).items():
            df.createOrReplaceTempView(name)
