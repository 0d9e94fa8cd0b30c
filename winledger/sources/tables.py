"""Read tables by name from a store or from a folder of plain Parquet snapshots."""

from pyspark.sql import DataFrame, SparkSession

from winledger.sources.files import literal_path
from winledger.sources.store import Store

# The ``notes`` key for a store's upstream location, such as the raw tables that the marts are built on.
BASE_LOCATION = "base_location"


class Tables:
    """A catalog of one location: its committed tables, any ``<name>.parquet``, and the tables of its base location."""

    def __init__(self, spark: SparkSession, location: str):
        store = Store(spark, location)
        self.spark = spark
        self.location = store.location
        self.published = store.current()
        base_location = self.published.notes.get(BASE_LOCATION)
        self._base = Tables(spark, base_location) if base_location else None

    def _holds(self, name: str) -> bool:
        return self.published.has(name) or (self.location / f"{name}.parquet").exists()

    def owner(self, name: str) -> "Tables":
        """Return the first catalog in the base chain, starting here, that has the table, or the last if none does."""
        return (
            self if self._base is None or self._holds(name) else self._base.owner(name)
        )

    def locations(self) -> list[str]:
        """Return this location followed by its base locations."""
        return [str(self.location), *(self._base.locations() if self._base else ())]

    def has(self, name: str) -> bool:
        return self.owner(name)._holds(name)

    def paths(self, name: str) -> list[str]:
        """Return the paths of a table's Parquet files or folders."""
        owner = self.owner(name)
        return (
            owner.published.paths(name)
            if owner.published.has(name)
            else [f"{owner.location}/{name}.parquet"]
        )

    def read(self, name: str) -> DataFrame:
        owner = self.owner(name)
        if owner.published.has(name):
            return owner.published.read(name)
        return self.spark.read.parquet(*map(literal_path, owner.paths(name)))


def set_base_location(store: Store, base: Tables) -> None:
    """Make the tables of ``base`` readable through ``store`` without copying them."""
    location, (base_location, *ancestor_locations) = (
        str(store.location),
        base.locations(),
    )
    if location in ancestor_locations:
        raise ValueError(
            f"{base_location} builds on {location}, not the other way round"
        )
    if location != base_location:
        with store.update() as txn:
            txn.notes[BASE_LOCATION] = base_location


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the named table from a location."""
    return Tables(spark, location).read(name)
