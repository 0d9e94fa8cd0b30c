"""End-to-end pipeline from payroll workbooks and statistics snapshots to tested marts."""

import logging

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from winledger.domain import STATS_KINDS
from winledger.plans.payroll_extract import extract_payroll
from winledger.plans.raw_load import Snapshot, get_payroll_snapshots, load_raw_tables
from winledger.plans.validation import check_models, validate_raw_tables
from winledger.plans.warehouse_build import build_warehouse
from winledger.sources.files import literal_path
from winledger.sources.seeds import load_team_list
from winledger.sources.store import Store
from winledger.sources.tables import Tables
from winledger.sources.workbooks import read_workbook_files
from winledger.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("extract", "load", "validate", "seed", "build", "check")
_FINISHED_STAGES_KEY = "finished_stages"
_INPUT_FINGERPRINT_KEY = "input_fingerprint"


class Refresh:
    """Resumable pipeline from a source location to the ``snapshots``, ``raw``, ``marts`` and ``audit`` folders.

    The source contains the workbooks, the ``batting`` and ``pitching`` snapshots, and the team list as
    ``dim_teams.csv`` or as a table. Each completed stage is recorded at the target, so a restarted run
    resumes from the first incomplete stage. If the source has changed in the meantime, all stages
    are rerun.
    """

    def __init__(self, spark: SparkSession, source: str, target: str):
        self.spark = spark
        self.source = Tables(spark, source)
        self._team_list = self.source.location / "dim_teams.csv"
        self._progress = Store(spark, target)
        self.snapshots, self.raw, self.marts, self.audit = (
            str(self._progress.location / name)
            for name in ("snapshots", "raw", "marts", "audit")
        )

    def extract(self) -> None:
        extract_payroll(self.spark, str(self.source.location), self.snapshots)

    def load(self) -> None:
        payroll_snapshots = get_payroll_snapshots(
            Store(self.spark, self.snapshots).current()
        )
        stats_snapshots = {
            kind: Snapshot(self.source.paths(kind)) for kind in STATS_KINDS
        }
        load_raw_tables(
            self.spark, payroll_snapshots | stats_snapshots, self.raw, replace=True
        )

    def validate(self) -> None:
        validate_raw_tables(self.spark, self.raw, self.audit)

    def seed(self) -> None:
        if self._team_list.exists():
            load_team_list(self.spark, str(self._team_list), self.raw)
        else:
            Store(self.spark, self.raw).replace(
                "dim_teams", self.source.read("dim_teams")
            )

    def build(self) -> None:
        build_warehouse(self.spark, self.raw, self.marts)

    def check(self) -> None:
        for failed_check in (
            check_models(self.spark, self.marts, self.audit)
            .filter("failures > 0")
            .collect()
        ):
            log.warning("%s: %s on %s has %d failures", *failed_check)

    def _input_fingerprint(self) -> str:
        """Compute a checksum of each input file's path, size and modification time, without opening any file."""
        tables = filter(
            self.source.has, ("payroll_workbooks", *STATS_KINDS, "dim_teams")
        )
        paths = [path for table in tables for path in self.source.paths(table)]
        paths += [self._team_list] if self._team_list.exists() else []
        files_df = self.spark.read.load(
            [*map(literal_path, paths)], format="binaryFile", recursiveFileLookup=True
        )
        metadata_df = files_df.drop("content")
        if not self.source.has("payroll_workbooks"):
            metadata_df = metadata_df.union(
                read_workbook_files(self.spark, str(self.source.location)).drop(
                    "file_bytes"
                )
            )
        return str(
            metadata_df.agg(
                F.sum(xxhash64(*metadata_df.columns).cast("decimal(20, 0)"))
            ).first()[0]
        )

    def _record(self, finished_stages: list[str], fingerprint: str) -> None:
        with self._progress.update() as txn:
            txn.notes |= {
                _FINISHED_STAGES_KEY: finished_stages,
                _INPUT_FINGERPRINT_KEY: fingerprint,
            }

    def run(self, *, anew: bool = False) -> Warehouse:
        """Run the pending stages, or all if ``anew`` is set, and return the marts. Failed checks are only reported."""
        fingerprint = self._input_fingerprint()
        progress = self._progress.current().notes
        finished = (
            []
            if anew or progress.get(_INPUT_FINGERPRINT_KEY) != fingerprint
            else progress[_FINISHED_STAGES_KEY]
        )
        self._record(finished, fingerprint)
        for stage in STAGES:
            log.info(
                "Stage %s%s", stage, " is finished already" if stage in finished else ""
            )
            if stage not in finished:
                getattr(self, stage)()
                finished = [*finished, stage]
                self._record(finished, fingerprint)
        warehouse = Warehouse(self.spark, self.marts)
        warehouse.publish_views()
        return warehouse
