"""Row builders and a small edge-case league dataset. All names, files and data errors are synthetic."""

from tests.support.tables import make_timestamp
from tests.support.workbooks import (
    expected_sheet_rows,
    make_workbook,
    make_workbook_from_xml,
)
from winledger.domain import ARBITRATION, GUARANTEED, OFF_ROSTER, PRE_ARBITRATION


def pay(player_id, salary, team="Owls", season=2024, **overrides) -> dict:
    return {
        "player": f"Player {player_id}",
        "player_id": player_id,
        "salary": salary,
        "contract_status": GUARANTEED,
        "team": team,
        "season": season,
        "source_file": f"{team}-{season}.xlsx",
        **overrides,
    }


def bat(idfg, war, pa=500, season=2024, **overrides) -> dict:
    return {
        "idfg": idfg,
        "name": f"Player {idfg}",
        "team": "OWL",
        "season": season,
        "war": war,
        "pa": pa,
        **overrides,
    }


def make_pitching_row(idfg, war, ip=100.0, season=2024, **overrides) -> dict:
    return {
        "idfg": idfg,
        "name": f"Player {idfg}",
        "team": "OWL",
        "season": season,
        "war": war,
        "ip": ip,
        **overrides,
    }


def team(name, league="AL", division="East") -> dict:
    abbreviation = name[:3].upper()
    return {
        "team_id": abbreviation,
        "team_name": name,
        "abbreviation": abbreviation,
        "league": league,
        "division": division,
    }


def summary(estimate, team="Owls", season=2024) -> dict:
    source_file = f"{team}-{season}.xlsx"
    return {
        "team": team,
        "season": season,
        "luxury_tax_payroll_estimate": estimate,
        "source_file": source_file,
    }


def make_payment_row(amount, team="Owls", season=2024, **overrides) -> dict:
    payment = {
        "description": "Buyout",
        "amount": amount,
        "payment_type": "Other Payments",
    }
    return {
        **payment,
        "team": team,
        "season": season,
        "source_file": f"{team}-{season}.xlsx",
        **overrides,
    }


def make_load_log_row(
    minutes, status, file_name="a.parquet", table="batting", **overrides
) -> dict:
    return {
        "table_name": table,
        "file_name": file_name,
        "status": status,
        "last_load_time": make_timestamp(minutes),
        **overrides,
    }


def download(path, content, minutes=0) -> dict:
    return {
        "file_path": path,
        "modified_at": make_timestamp(minutes),
        "file_bytes": content,
    }


def make_export_row(path, kind, csv_text, minutes=0) -> dict:
    return {
        "file_path": path,
        "kind": kind,
        "modified_at": make_timestamp(minutes),
        "csv_text": csv_text,
    }


def make_roster_workbook(
    season: int, salaries: dict[int, float], estimate: float | None = None
) -> bytes:
    players = [
        [f"Player {player_id}", player_id, salary]
        for player_id, salary in salaries.items()
    ]
    sheets = {GUARANTEED: [["Player", "playerId", season], *players]}
    if estimate is not None:
        sheets["Luxury Tax Payroll Estimate"] = [
            ["Description", season],
            ["Estimated Luxury Tax Payroll", estimate],
        ]
    return make_workbook(sheets)


_MESSY_WORKBOOK = make_workbook(
    {
        GUARANTEED: [
            [
                "playerId",
                "Player",
                "Age",
                "Service Time",
                "Contract",
                "Info",
                "AAV",
                2026,
                2024,
                2025,
                2024,
                2035,
            ],
            [
                1,
                " Ann ",
                " 31.5 ",
                "4.084",
                "\t2yr/$3M ",
                " nan ",
                "$1,500,000",
                "ARB 1 ",
                " $2,000,000",
                12e6,
                9,
                9,
            ],
            ["2.0", "Bo", "$30", None, None, "a & b", "12d", " ", "($500)", "1e999", 9],
            [3, None, 22, None, None, None, None, None, 700000],
            [],
            ["sa4", "Cy", "x", None, " ", None, None, 'say "no"', "-$500", "-.5e1"],
        ],
        OFF_ROSTER: [["Player", 2023], ["Di", 5]],
        "guaranteed": [["Player", 2024], ["Not on a known sheet", 5]],
        "Other Payments": [
            ["Description", 2024, 2025],
            [" ", "$5", "TBD"],
            ["Buyout", None, -7],
            [None, 1],
        ],
        "Luxury Tax Payroll Estimate": [
            ["Description", 2024],
            ["estimated luxury tax payroll", 1],
            ["Total Estimated Luxury Tax Payroll", None],
            ["Estimated Luxury Tax Payroll", 3],
        ],
    }
)

_DOWNLOADS = [
    download("in/2021/Owls-2024.xlsx", _MESSY_WORKBOOK, 30),
    download(
        "in/z/Owls_2024.xlsx", make_roster_workbook(2024, {1: 1.0, 9: 9.0}, 10.0), 10
    ),
    download("in/a/Geese-2025.xlsx", make_roster_workbook(2025, {3: 5e6}, 6e6), 20),
    download("in/b/Geese-2025.xlsx", make_roster_workbook(2025, {3: 7e6, 4: 1e6}), 20),
    download(
        "in/Geese-2023.xlsx", make_workbook({"Notes": [["Text"], ["No players yet"]]})
    ),
    download("in/Voles-2022.xlsx", make_roster_workbook(2021, {5: 1e6}, 2e6)),
    download("in/Voles-2021.xlsx", make_workbook({GUARANTEED: [["Player", 2021]]})),
    download("in/late/Geese-2025.xlsx", make_roster_workbook(2025, {3: 9e6})[:-30], 99),
    download(
        "in/torn/Owls-2024.xlsx",
        make_workbook_from_xml({GUARANTEED: "", "Notes": "<row>"}),
        99,
    ),
    download("in/Owls.xlsx", make_roster_workbook(2024, {1: 1.0})),
    download("in/-2024.xlsx", make_roster_workbook(2024, {1: 1.0})),
    download("in/Owls-2024.XLSX", make_roster_workbook(2024, {1: 1.0}), 99),
    download("read me 2025.txt", b"Not a workbook"),
]

EDGE_CASE_TABLES = {
    "dim_teams": [
        team("Owls"),
        team("Geese", "AL", "West"),
        team("Voles", "XL", "North"),
    ],
    "payroll_players": [
        pay(
            "1",
            12e6,
            aav=11e6,
            age=31.5,
            service_time=" 4.084 ",
            contract="3yr/$33M",
            future_salaries='{"2025": 1.2E7, "2026": "FREE AGENT", "2027": NaN, "2028": null}',
        ),
        pay(
            "1",
            10e6,
            season=2023,
            age=30.5,
            aav=11.2e6,
            contract="3yr/$33M",
            future_salaries='{"2024": "5"}',
        ),
        pay(
            "1",
            9e6,
            season=2021,
            contract="100yr, $800k",
            future_salaries='{"2020": 1, "later": 2, "2030": -3}',
        ),
        pay(
            " 2.0 ",
            3e6,
            contract_status=ARBITRATION,
            service_time="n/a",
            future_salaries='{"2025": "FREE AG',
        ),
        pay(
            "2",
            2e6,
            contract_status=OFF_ROSTER,
            service_time="1e999",
            future_salaries='{"2025": 1} and more',
        ),
        pay(
            "3",
            1e6,
            "Geese",
            player="D'Arcy Quill",
            contract_status=PRE_ARBITRATION,
            future_salaries="[1]",
        ),
        pay(
            "3",
            4e6,
            "Geese",
            2025,
            contract="0 yr, $1.1m",
            aav=1.1e6,
            future_salaries="{}",
        ),
        pay("3", 5e5, "Geese", 2023, contract_status=PRE_ARBITRATION),
        pay("4", 2e6, contract_status=PRE_ARBITRATION),
        pay("4", 2e6, "Geese", player="Émile Four"),
        pay("4", 2e6, "Geese", player="Émile Four"),
        pay("5", 9e6, "Geese", age=150.0),
        pay("5", -1e6, "owls ", 2025),
        pay("5", 0.0, "Voles", 2025),
        pay("6", 175e4, "Geese", contract_status="guaranteed"),
        pay("7", 75e6),
        pay("7", 60e6, season=2026),
        pay("8", None),
        pay("5000000000", 0.0, "Voles"),
        pay("SA9", 1e6, player="Late Bloomer", age=20.9, season=2023),
        pay("90", 1e6, player=" late  bloomer", age=21.2),
        pay(" sa10", 75e6),
        pay(None, 8e5, player="Playr 1"),
        pay(None, 8e5, player="Playr 1"),
        pay("", 7e5, player=""),
        pay(".0", -2.5),
    ],
    "payroll_other_payments": [
        make_payment_row(5e5, future_amounts='{"2025": 250000.0, "2026": NaN}'),
        make_payment_row(5e5, future_amounts='{"2025": 250000.0, "2026": NaN}'),
        make_payment_row(
            -2e6, "Geese", payment_type="Other Luxury Tax Payments", description=" "
        ),
        make_payment_row(None, "Moles", 2020, future_amounts='{"2021": "TBD"'),
    ],
    "payroll_summary": [
        summary(20e6),
        summary(21e6),
        summary(None, "Voles"),
        summary(1e6, "Moles", 2022),
    ],
    "batting": [
        bat(1, 6.0, 600, age=31, wrc_plus=150.5),
        bat(1, 3.0, season=2023, age=30, wrc_plus=-0.4),
        bat(3, 1.4, 5, team="- - -"),
        bat(3, 2.5, season=2025, team="ZZZ"),
        bat(3, 2.5, season=2023, team="SFG"),
        bat(4, 2.0, 100),
        bat(4, 2.5, 90, name=None, team=None),
        bat(5, -1.0, 300, age=40),
        bat(5, 0.1, season=2025, age=41),
        bat(6, 0.5, 99),
        bat(7, None, None),
        bat(11, 4.0, season=2020),
        bat(5_000_000_000, 0.0),
    ],
    "pitching": [
        make_pitching_row(2, 1.0, 30.0, era=3.125, fip=2.675),
        make_pitching_row(3, -0.4, 0.0),
        make_pitching_row(3, -0.4, 0.0),
        make_pitching_row(90, 0.3, 29.2),
        make_pitching_row(12, None, None),
    ],
    "load_log": [
        make_load_log_row(
            0, "Load failed", error_count=2, first_error_message="two\nlines"
        ),
        make_load_log_row(30, "Load failed"),
        make_load_log_row(30, "Loaded", rows_loaded=10),
        make_load_log_row(60.001, "Load failed"),
        make_load_log_row(60, "Load skipped", "b.parquet"),
        *[make_load_log_row(24 * 60 + 30, "Loaded", table="pitching", rows_loaded=1)]
        * 4,
        make_load_log_row(24 * 60 + 29, "Load failed", table="pitching"),
        make_load_log_row(5, "load failed", "c.parquet"),
    ],
    "payroll_workbooks": _DOWNLOADS,
    "payroll_sheet_rows": expected_sheet_rows(_DOWNLOADS),
    "leaderboard_exports": [
        make_export_row(
            "b1.csv",
            "batting",
            'IDfg,Season,Name, PA ,WAR,wRC+,Def,1B,Singles,"Odd, ""one""",a,A,a_2,,Kind,x.y\r\n'
            '1,2024,"Ann ""Ace"", Jr.",600,7.5,--,1e1,3,4,,,,,,,,surplus\r\n'
            '20,2025,"Two\nLines",1,.5, 1,NaN\r\n'
            "20,2025,Later line,2\r\n"
            "21,2024,No time,0\r\n22,2020,Too early,9\r\n,2024,No id,9\r\n23.0,2024,Odd id,9\r\n"
            "\r\n"
            '24,2024,5\'11" tall,+7,1e999\r\n25,2024,"Cut sho',
            5,
        ),
        make_export_row(
            "b0.csv", "batting", "pa,idfg,season,team\n5,1,2024,\n5,4,2024,OWL\n", 5
        ),
        make_export_row(
            "p.csv",
            "pitching",
            "IDfg,Season,IP,ERA,ERA-,FB%,FB%,-WPA\n3,2024,1.0,3.5,90,.4,.6,-1\n2,2024,0.2",
        ),
        make_export_row(
            "header.csv", "pitching", "IDfg,Season,IP,K/9+,O-Swing% (sc),+WPA\n"
        ),
        make_export_row("nothing.csv", "pitching", ""),
        make_export_row("blank.csv", "pitching", "\nIDfg,Season,IP\n9,2024,5\n"),
        make_export_row("refused.csv", "batting", "<html>\n<p>Refused</p>\n"),
        make_export_row("fielding.csv", "fielding", "IDfg,Season,PA,1B\n30,2024,5,1\n"),
    ],
}
