import datetime

import pytest

from tests.support import league
from tests.support.leaderboards import parse_csv_rows, expected_column_names
from tests.support.tables import (
    assert_same_rows,
    make_dataframe,
    collect_records,
    read_table_rows,
)
from tests.support.workbooks import (
    expected_cells,
    make_workbook,
    make_workbook_from_xml,
)
from winledger.extract.queries import rejected_workbooks
from winledger.sources import leaderboards, queries, seeds, workbooks
from winledger.sources.store import Store

TEAM_LIST_HEADER = "team_id,team_name,abbreviation,league,division"


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_workbook_scan_matches_reference_reader(spark, request, tables):
    location = request.getfixturevalue(tables)
    assert_same_rows(
        queries.workbook_scan(spark, location),
        expected_cells(read_table_rows(location, "payroll_workbooks")),
    )


def test_decodes_all_cell_encodings(spark):
    shared_strings_xml = (
        "<si><t>Name</t></si>"
        '<si><r><rPr><b/></rPr><t xml:space="preserve"> R&amp;D</t></r><r><t>_x000D_</t></r><rPh><t>hint</t></rPh></si>'
    )
    rows_xml = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1"><v>2024</v></c></row>'
        '<row r="4"><c r="A4" t="s"><v>1</v></c><c r="C4" s="3"/><c r="AB4"><f>1+1</f><v>2.50</v></c></row>'
        '<row><c t="str"><f>A4</f><v>_x005F_x0041_</v></c><c t="inlineStr"><is><t>no heading</t></is></c></row>'
    )
    files_df = make_dataframe(
        spark,
        "payroll_workbooks",
        [
            league.download(
                "a.xlsx", make_workbook_from_xml({"P&L": rows_xml}, shared_strings_xml)
            )
        ],
    )
    cells_df = workbooks.explode_workbook_cells(
        workbooks.decode_workbooks(files_df)
    ).drop("file_path")
    assert sorted(cells_df.collect()) == [
        ("P&L", 4, 1, "Name", " R&D\r"),
        ("P&L", 4, 28, "2024", "2.50"),
        ("P&L", 5, 1, "Name", "_x0041_"),
        ("P&L", 5, 2, None, "no heading"),
    ]


def test_corruption_at_end_of_large_workbook_discards_all_its_rows(spark):
    rows_xml = "<row><c><v>1</v></c></row>" * 12_000
    files = [
        league.download("whole.xlsx", make_workbook_from_xml({"Sheet": rows_xml})),
        league.download(
            "torn.xlsx",
            make_workbook_from_xml(
                {"Sheet": rows_xml + '<row><c t="s"><v>5</v></c></row>'}
            ),
        ),
    ]
    decoded_df = workbooks.decode_workbooks(
        make_dataframe(spark, "payroll_workbooks", files)
    )
    assert workbooks.sheet_rows(decoded_df).groupBy("file_path").count().collect() == [
        ("whole.xlsx", 11_999)
    ]
    assert [
        row.file_path for row in workbooks.get_unreadable_files(decoded_df).collect()
    ] == ["torn.xlsx"]


def test_scan_tolerates_any_single_corrupt_byte(spark):
    # Synthetic corruption: flip each byte of a workbook in turn, or set it to the ID of another compression method.
    valid_bytes = league.make_roster_workbook(2024, {1: 5.0})
    files = [
        league.download(
            f"{offset}-{value}.xlsx",
            valid_bytes[:offset] + bytes([value]) + valid_bytes[offset + 1 :],
        )
        for offset in range(len(valid_bytes))
        for value in {12, 14, valid_bytes[offset] ^ 255}
    ]
    file_results = workbooks.get_file_results(
        workbooks.decode_workbooks(make_dataframe(spark, "payroll_workbooks", files))
    ).collect()
    assert len(file_results) == len(files)
    assert {"", "OSError", "BadZipFile"} <= {
        (row.error or "").partition(":")[0] for row in file_results
    }


def test_scans_selected_sheets_in_nested_folders(spark, tmp_path):
    (tmp_path / "new drop").mkdir()
    content = make_workbook({"One": [["Player"], ["Ann"]], "Two": [["Player"], ["Bo"]]})
    (tmp_path / "new drop" / "Tin Geese 100%-2024.xlsx").write_bytes(content)
    (tmp_path / "notes.txt").write_text("Not a workbook")
    path = "new drop/Tin Geese 100%-2024.xlsx"
    assert queries.workbook_scan(spark, str(tmp_path), ["Two"]).collect() == [
        (path, "Two", 2, 1, "Player", "Bo")
    ]
    listing_df = queries.file_listing(spark, str(tmp_path)).select(
        "file_path", "size_bytes", "status", "team"
    )
    assert sorted(listing_df.collect()) == [
        (path, len(content), "ok", "Tin Geese 100%"),
        ("notes.txt", 14, "ignored", None),
    ]


def test_rejected_workbooks_include_rejection_reason(spark, awkward):
    assert {
        row.file_path: row.reason
        for row in rejected_workbooks(spark, awkward).collect()
    } == {
        "in/late/Geese-2025.xlsx": "unreadable",
        "in/torn/Owls-2024.xlsx": "unreadable",
        "in/Owls.xlsx": "no_season",
        "in/-2024.xlsx": "no_team",
    }


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_normalized_column_names_match_reference_implementation(spark, request, tables):
    location = request.getfixturevalue(tables)
    expected = []
    for export in read_table_rows(location, "leaderboard_exports"):
        header = parse_csv_rows(export["csv_text"])[0]
        for position, (raw_name, name) in enumerate(
            zip(header, expected_column_names(header, export["kind"])), 1
        ):
            has_special_chars = bool(
                set(name) - set("abcdefghijklmnopqrstuvwxyz0123456789_")
            )
            expected.append(
                (export["file_path"], position, raw_name, name, has_special_chars)
            )
    assert sorted(queries.normalize_column_names(spark, location).collect()) == sorted(
        expected
    )


def test_typed_leaderboard_is_normalized_and_filtered_like_csv_export(spark):
    rows = [
        (1, 2024, 5, 0.2),
        (2, 2024, 0, 0.3),
        (3, 2020, 5, 0.4),
        (None, 2024, 5, 0.5),
    ]
    input_df = spark.createDataFrame(rows, ["IDfg", "Season", "PA", "K%"])
    valid_rows = leaderboards.ingest_stats(input_df, "batting").collect()
    assert [row.asDict() for row in valid_rows] == [
        {"idfg": 1, "season": 2024, "pa": 5, "k_pct": 0.2}
    ]


def test_normalizes_dataframe_column_names(spark):
    stats_df = (
        spark.range(1)
        .selectExpr("id", "id", "id", "id")
        .toDF("IDfg", "1B", "FB%", "FB%")
    )
    assert leaderboards.normalize_column_names(stats_df, "batting").columns == [
        "idfg",
        "singles",
        "fb_pct",
        "fb_pct_2",
    ]


@pytest.mark.parametrize(
    "seasons", [(2025, 2021), (1870, 2021), (2021, datetime.date.today().year + 1)]
)
def test_rejects_invalid_season_range(seasons):
    with pytest.raises(ValueError, match="Seasons must run"):
        leaderboards.validate_season_range(*seasons)


def test_team_list_round_trips_arbitrary_strings(spark, tmp_path):
    values = [" padded ", "", "a,b", 'say "hi"', "two\nlines", "cr\r\nlf\r"]
    values += ["Ñandús", "007", "NULL", "#1", "back\\", '""']
    teams = [dict.fromkeys(TEAM_LIST_HEADER.split(","), value) for value in values]
    seeds.write_seed_csv(
        make_dataframe(spark, "dim_teams", teams), str(tmp_path / "teams.csv")
    )
    for _ in range(2):
        assert_same_rows(
            seeds.load_team_list(
                spark, str(tmp_path / "teams.csv"), str(tmp_path / "raw")
            ),
            teams,
        )


@pytest.mark.parametrize(
    "text",
    [
        f"{TEAM_LIST_HEADER}\nGEE,Geese,GEE,AL\n",
        f"{TEAM_LIST_HEADER}\nGEE,Geese,GEE,AL,West,extra\n",
        f'{TEAM_LIST_HEADER}\nGEE,"Gee"se,GEE,AL,West\n',
        "id,name,code,league,division\nGEE,Geese,GEE,AL,West\n",
    ],
)
def test_malformed_team_list_leaves_existing_table_unchanged(spark, tmp_path, text):
    (tmp_path / "good.csv").write_bytes(
        f"﻿{TEAM_LIST_HEADER}\r\nOWL,Owls,OWL,AL,East\r\n".encode()
    )
    (tmp_path / "bad.csv").write_text(text)
    seeds.load_team_list(spark, str(tmp_path / "good.csv"), str(tmp_path / "raw"))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        seeds.load_team_list(spark, str(tmp_path / "bad.csv"), str(tmp_path / "raw"))
    assert collect_records(Store(spark, str(tmp_path / "raw")).read("dim_teams")) == [
        league.team("Owls")
    ]
