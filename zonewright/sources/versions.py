"""A keyed Parquet table with atomic, versioned writes, so an interrupted job never leaves a partial update."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructField, StructType

from zonewright.functions.expressions import with_sql_columns, summarize
from zonewright.operators.skew import Lookup
from zonewright.sources.tables import list_completed_tables, write_table

# Compact the table into a new snapshot after this many consecutive upserts to keep reads cheap.
MAX_UPSERTS = 16


class VersionedTable:
    """A directory of numbered versions, each either a full snapshot or a delta of upserted rows.

    A version is committed once Spark marks its directory complete. Upserts write only the changes, and files
    are never deleted: the storage owner can expire versions older than the latest snapshot.
    Only one writer at a time is supported. If `ordered` is set, snapshots are sorted by key so that selective
    key lookups skip most files.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], ordered: bool = False
    ) -> None:
        self._spark = spark
        self._path = path
        self._key = list(key)
        self._ordered = ordered

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._live_versions())

    def read(self) -> DataFrame:
        """Return the current rows, taking each key from the latest version that contains it."""
        version_paths = [f"{self._path}/{name}" for name in self._live_versions()]
        if not version_paths:
            raise FileNotFoundError(f"no complete version of the table {self._path}")
        snapshot_df = self._spark.read.parquet(version_paths[0])
        schema = StructType(
            [*snapshot_df.schema, StructField("_cleared", BooleanType())]
        )
        return self._overlaid(
            snapshot_df,
            [
                self._spark.read.schema(schema).parquet(path)
                for path in version_paths[1:]
            ],
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents by committing `df` as a new snapshot."""
        self._commit(df.orderBy(*self._key) if self._ordered else df, "whole")

    def upsert(self, df: DataFrame, delete_keys_df: DataFrame | None = None) -> None:
        """Upsert `df`, removing all existing rows whose key appears in `df` or `delete_keys_df`.

        This operation is idempotent.
        """
        changes_df = with_sql_columns(df, _cleared="false")
        if delete_keys_df is not None:
            tombstones_df = delete_keys_df.selectExpr(*self._key, "true AS _cleared")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        n_versions = len(self._live_versions())
        if not n_versions:
            self.replace(df)
        elif n_versions > MAX_UPSERTS:
            self.replace(self._overlaid(self.read(), [changes_df]))
        else:
            self._commit(changes_df, "upsert")

    def _live_versions(self) -> list[str]:
        """Return the version names of the latest snapshot and all subsequent deltas."""
        names = sorted(list_completed_tables(self._spark, self._path))
        snapshot_indices = [
            i for i, name in enumerate(names) if name.endswith("-whole")
        ]
        return names[snapshot_indices[-1] :] if snapshot_indices else []

    def _commit(self, df: DataFrame, kind: str) -> None:
        versions = self._live_versions()
        next_version = int(versions[-1].split("-")[0]) + 1 if versions else 0
        write_table(df, f"{self._path}/{next_version:010d}-{kind}")

    def _overlaid(
        self, snapshot_df: DataFrame, delta_dfs: list[DataFrame]
    ) -> DataFrame:
        if not delta_dfs:
            return snapshot_df
        changes_df = reduce(
            DataFrame.unionByName,
            (with_sql_columns(df, _step=str(i)) for i, df in enumerate(delta_dfs)),
        )
        latest_versions = Lookup(
            summarize(changes_df, self._key, _last_step="max(_step)"), self._key
        )
        upserted_df = latest_versions.join(changes_df).filter(
            "_step = _last_step AND NOT _cleared"
        )
        return (
            latest_versions.join(snapshot_df, "anti")
            .select(*snapshot_df.columns)
            .unionByName(upserted_df.select(*snapshot_df.columns))
        )
