"""Data quality jobs that profile and test tables and persist the results for auditing."""

from pyspark.sql import DataFrame, SparkSession

from winledger import schemas
from winledger.domain import SALARY_CEILING
from winledger.quality import profiling
from winledger.quality.assertions import ALL_ASSERTIONS
from winledger.quality.suite import Assertions, run_assertions, tested_columns
from winledger.session import run_concurrently
from winledger.sources.store import Store, StoreVersion
from winledger.warehouse import MARTS, Warehouse

VALIDATION_REPORT_TABLE = "validation_report"
ASSERTION_OUTCOMES_TABLE = "assertion_outcomes"


def validate_raw_tables(
    spark: SparkSession,
    raw_location: str,
    target: str,
    salary_ceiling: float = SALARY_CEILING,
) -> StoreVersion:
    """Profile the five raw tables and write the six reports to ``target``, all from the same version of the data."""
    raw_tables = Warehouse(spark, raw_location).tables(schemas.RAW_TABLES)
    payroll_tables = {name: raw_tables[name] for name in schemas.PAYROLL_SCHEMAS}
    players_and_summary = {
        name: raw_tables[name] for name in ("payroll_players", "payroll_summary")
    }
    report_builders = {
        VALIDATION_REPORT_TABLE: lambda: profiling.validation_report(
            raw_tables, salary_ceiling
        ),
        "season_coverage": lambda: profiling.season_coverage(raw_tables),
        "key_coverage_diff": lambda: profiling.key_coverage_diff(players_and_summary),
        "duplicate_key_report": lambda: profiling.duplicate_key_report(raw_tables),
        "salary_outliers": lambda: profiling.salary_outliers(
            raw_tables["payroll_players"], salary_ceiling
        ),
        "rows_per_source_file": lambda: profiling.rows_per_source_file(payroll_tables),
    }
    with Store(spark, target).update() as txn:
        run_concurrently(
            spark,
            lambda name: txn.replace(name, report_builders[name]()),
            report_builders,
        )
    return txn


def check_models(
    spark: SparkSession,
    location: str,
    target: str,
    assertions: Assertions = ALL_ASSERTIONS,
) -> DataFrame:
    """Run assertions on the models at ``location``, write the results to ``target`` and return them."""
    mart_assertions = {
        model: rules for model, rules in assertions.items() if model in MARTS
    }
    other_assertions = {
        model: rules for model, rules in assertions.items() if model not in MARTS
    }

    with Store(spark, target).update() as txn:
        txn.create(ASSERTION_OUTCOMES_TABLE, schemas.ASSERTION_RESULTS)

        def run_assertion_group(group: Assertions) -> None:
            warehouse = Warehouse(spark, location)
            if group is mart_assertions:
                warehouse.value_once(tested_columns(group))
            txn.append(ASSERTION_OUTCOMES_TABLE, run_assertions(warehouse, group))

        run_concurrently(
            spark,
            run_assertion_group,
            filter(None, [mart_assertions, other_assertions]),
        )
    return txn.read(ASSERTION_OUTCOMES_TABLE)
