"""A date-partitioned, single-writer Parquet table that is updated in place."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.sinks.partitions import replace_partitions
from viewtide.sources.files import create_empty_df, load_folder, load_partitions
from viewtide.workspace import (
    list_child_names,
    exists,
    resolve_hadoop_path,
    new_run_folder,
    touch,
)

# Dynamic overwrite skips partitions with no rows, so an emptied partition gets one placeholder row with this flag.
_PLACEHOLDER_COLUMN = "_vacant"


@dataclass(frozen=True)
class StoredTable:
    """A table whose updates rewrite only the affected date partitions and are safe to retry after any interruption.

    Open it with ``by_day``, which first recovers any update that a previous run left partially applied.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    @classmethod
    def by_day(
        cls, spark: SparkSession, path: str, schema: str, date_col: str
    ) -> StoredTable:
        """Open a table partitioned by ``date_col``."""
        return cls(spark, path, schema, date_col)._recovered()

    def is_seeded(self) -> bool:
        """Return whether the initial load (``seed``) has completed."""
        return exists(self.spark, f"{self.path}/_SEEDED")

    def seed(self, rows: DataFrame) -> None:
        """Load the table's initial data."""
        self._publish(self._stored_form(rows, vacancies=()))
        touch(self.spark, f"{self.path}/_SEEDED")

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``. Call again after an update."""
        return (
            self._scan(self.path, days)
            .filter(F.col(_PLACEHOLDER_COLUMN).isNull())
            .drop(_PLACEHOLDER_COLUMN)
        )

    def days(self) -> list[date]:
        """Return the sorted dates of all partitions ever written, without scanning any data."""
        partition_specs = (
            name.partition("=") for name in list_child_names(self.spark, self.path)
        )
        return sorted(
            date.fromisoformat(value)
            for column, _, value in partition_specs
            if column == self.partition
        )

    def partitions_of(self, rows: DataFrame) -> list[date]:
        """Return the distinct partition dates in ``rows``."""
        return [row[0] for row in rows.select(self.partition).distinct().collect()]

    def rewrite(self, rows: DataFrame, days: Collection[date]) -> None:
        """Overwrite the partitions for ``days`` with ``rows``, clearing any that receive no rows.

        ``rows`` may be derived from those partitions. If any of them already exist, the rows are fully staged first.
        An interrupted publish is replayed the next time the table is opened, so no stored data is lost.
        """
        existing_days = set(days).intersection(self.days())
        if not existing_days:
            self._publish(self._stored_form(rows, vacancies=()))
            return
        staging_dir = new_run_folder(f"{self.path}/_staged")
        self._stored_form(rows, existing_days).write.parquet(staging_dir)
        touch(self.spark, f"{staging_dir}/_COMPLETE")
        self._swap_in(staging_dir)
        for cleanup_path in (f"{staging_dir}/_COMPLETE", staging_dir):
            file_system, hadoop_path = resolve_hadoop_path(self.spark, cleanup_path)
            file_system.delete(hadoop_path, True)

    def replace(self, rows: DataFrame, scope: DataFrame) -> None:
        """Replace stored rows matching ``scope`` on all of its columns with ``rows``. Evaluates ``scope`` twice."""
        if affected_days := self.partitions_of(scope):
            unchanged_rows = self.read(affected_days).join(
                scope, scope.columns, "left_anti"
            )
            self.rewrite(
                unchanged_rows.unionByName(rows.select(*unchanged_rows.columns)),
                affected_days,
            )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``rows``, replacing existing rows with the same ``keys``."""
        self.replace(rows, rows.select(*keys))

    def _recovered(self) -> StoredTable:
        for name in sorted(list_child_names(self.spark, f"{self.path}/_staged")):
            staging_dir = f"{self.path}/_staged/{name}"
            if exists(self.spark, f"{staging_dir}/_COMPLETE") and not exists(
                self.spark, f"{staging_dir}/_PUBLISHED"
            ):
                self._swap_in(staging_dir)
                touch(self.spark, f"{staging_dir}/_PUBLISHED")
        return self

    def _swap_in(self, staging_dir: str) -> None:
        staged = self._scan(staging_dir)
        rows = staged.filter(F.col(_PLACEHOLDER_COLUMN).isNull())
        nonempty_days = rows.select(self.partition).distinct()
        self._publish(
            rows.unionByName(
                staged.filter(_PLACEHOLDER_COLUMN).join(
                    nonempty_days, self.partition, "left_anti"
                )
            )
        )

    @property
    def _file_schema(self) -> str:
        return f"{self.schema}, {_PLACEHOLDER_COLUMN} boolean"

    def _scan(self, path: str, days: Collection[date] | None = None) -> DataFrame:
        if days is None:
            rows = load_folder(self.spark, path, "parquet", self._file_schema)
        else:
            rows = load_partitions(
                self.spark, path, "parquet", self._file_schema, self.partition, days
            )
        return rows.select(create_empty_df(self.spark, self._file_schema).columns)

    def _stored_form(self, rows: DataFrame, vacancies: Collection[date]) -> DataFrame:
        schema = create_empty_df(self.spark, self._file_schema).schema
        partition_col = F.explode(F.lit(list(vacancies)).cast("array<date>")).alias(
            self.partition
        )
        placeholders = self.spark.range(0, 1, 1, 1).select(
            partition_col, F.lit(True).alias(_PLACEHOLDER_COLUMN)
        )
        with_placeholders = rows.unionByName(placeholders, allowMissingColumns=True)
        return with_placeholders.select(
            *(F.col(field.name).cast(field.dataType) for field in schema)
        )

    def _publish(self, rows: DataFrame) -> None:
        replace_partitions(rows, self.path, [self.partition], "parquet")
