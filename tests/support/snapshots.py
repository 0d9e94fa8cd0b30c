"""Expected workbook extraction output, computed without Spark."""

from pathlib import Path

from tests.support.tables import SCHEMAS, select_columns, run_spec_query, write_tables
from tests.support.workbooks import expected_sheet_rows

_SPEC_NAME_BY_TABLE = {
    "payroll_players": "listed_players",
    "payroll_other_payments": "listed_payments",
    "payroll_summary": "extract_summary",
}


def expected_snapshots(files: list[dict], scratch_dir: Path) -> dict[str, list[dict]]:
    """Return the expected rows of the three payroll tables for the given downloaded files."""
    location = write_tables(scratch_dir, payroll_sheet_rows=expected_sheet_rows(files))
    return {
        table: select_columns(
            run_spec_query(spec_name, location), *SCHEMAS[table].names
        )
        for table, spec_name in _SPEC_NAME_BY_TABLE.items()
    }
