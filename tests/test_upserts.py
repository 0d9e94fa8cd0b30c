"""Tests for upserts by key, including compaction and write amplification."""

import math

import pytest

from tests.support import league
from tests.support.tables import make_dataframe
from tests.support.workbooks import expected_sheet_rows
from winledger.operators.frames import literal_dataframe
from winledger.plans.merges import merge_workbooks
from winledger.sources import upserts
from winledger.sources.store import Store

TEAMS_SCHEMA = "season int, team string, wins int"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "100% [of a] store"))


def load(store, rows, partition_by="season"):
    store.replace(
        "teams", literal_dataframe(store.spark, rows, TEAMS_SCHEMA), partition_by
    )


def count_rows_written(store, name):
    """Count the rows in the folders that the latest version added to a table."""
    current = store.current()
    previous = store.version(store.latest_number() - 1)
    return current.read_folders(
        name, set(current.paths(name)) - set(previous.paths(name))
    ).count()


def upsert(store, *rows):
    updates_df = literal_dataframe(store.spark, rows, TEAMS_SCHEMA)
    with store.update() as update:
        upserts.upsert_by_key(
            update, "teams", updates_df.select("season", "team"), updates_df
        )


def content(store):
    return sorted(map(tuple, store.read("teams").collect()))


@pytest.mark.parametrize(
    "partition_by", [None, "season", "concat(season, ': 50% a/b')"]
)
def test_upsert_replaces_all_rows_with_matching_key(store, partition_by):
    load(
        store,
        [(2023, "Owls", 1), (2024, "Owls", 2), (2024, "Owls", 2), (2024, "Geese", 3)],
        partition_by,
    )
    upsert(store, (2024, "Owls", 4), (2025, "Owls", 5))
    assert content(store) == [
        (2023, "Owls", 1),
        (2024, "Geese", 3),
        (2024, "Owls", 4),
        (2025, "Owls", 5),
    ]


def test_upsert_deletes_keys_without_replacement_rows(spark, store, as_if_huge):
    load(store, [(2023, "Owls", 1), *[(2024, "Owls", 2)] * 9])
    unchanged_paths = store.current().paths("teams", [2023])
    with store.update() as update:
        keys_df = update.read("teams", [2024]).select("season", "team").distinct()
        upserts.upsert_by_key(
            update, "teams", keys_df, literal_dataframe(spark, [], TEAMS_SCHEMA)
        )
    assert (store.current().partitions("teams"), store.current().paths("teams")) == (
        ["2023"],
        unchanged_paths,
    )


def test_inserting_and_updating_new_keys_writes_only_their_rows(store):
    initial_rows = [(2024, f"Team {i}", 0) for i in range(200)]
    load(store, initial_rows)
    for wins in (1, 2):
        upsert(store, (2024, "Geese", wins), (2024, "Owls", wins))
        assert count_rows_written(store, "teams") == 2
    assert content(store) == sorted(
        [*initial_rows, (2024, "Geese", 2), (2024, "Owls", 2)]
    )


def test_late_workbook_does_not_rewrite_season_partition(spark, store):
    initial_rows = [
        league.pay(str(player_id), 1.0, team="Geese") for player_id in range(100)
    ]
    store.replace(
        "payroll_players",
        make_dataframe(spark, "payroll_players", initial_rows),
        "season",
    )
    file = league.download(
        "Owls-2024.xlsx", league.make_roster_workbook(2024, {1: 5.0})
    )
    merge_workbooks(
        store, make_dataframe(spark, "payroll_sheet_rows", expected_sheet_rows([file]))
    )
    assert (
        store.read("payroll_players", [2024]).count(),
        count_rows_written(store, "payroll_players"),
    ) == (101, 1)


def test_compacts_small_folders_without_data_loss(store, monkeypatch):
    monkeypatch.setattr(upserts, "_FOLDERS_PER_MERGE", 3)
    first_row, *remaining_rows = rows = [(2024, f"Team {i}", i) for i in range(6)]
    load(store, [first_row])
    for row in remaining_rows:
        upsert(store, row)
        assert len(store.current().paths("teams")) <= 3
    assert content(store) == rows


def test_folder_count_and_write_amplification_grow_logarithmically():
    num_changes = 10_000
    folder_sizes = {"loaded": 10**9}
    rewritten_size = 0
    for i in range(num_changes):
        if folders_to_compact := upserts.select_folders_to_compact(folder_sizes):
            folder_sizes[f"merge {i}"] = compacted_size = sum(
                map(folder_sizes.pop, folders_to_compact)
            )
            rewritten_size += compacted_size
        folder_sizes[f"change {i}"] = 1
        assert len(folder_sizes) <= 8 + math.log2(num_changes)
    assert "loaded" in folder_sizes and rewritten_size <= num_changes * math.log2(
        num_changes
    )
