"""Partitioned tables with atomic commits.

Spark's append and overwrite modes leave partial output when a job fails, and can't overwrite the data they
are reading. Each change is therefore a regular write to a new subdirectory, committed by a small numbered
manifest in ``_versions`` that lists the partition directories making up the new version. Superseded
directories are left in place for readers that still use them.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit, spark_partition_id
from pyspark.sql.types import StructType

from gridfold.identity import InputChangedError
from gridfold.runtime import (
    null_safe_filter_join,
    fits_single_task,
    estimate_task_count,
)
from gridfold.storage import Folder

PARQUET_OPTIONS = {"format": "parquet"}


class Step(NamedTuple):
    """Idempotency key for a change, such as a load or a micro-batch, so a rerun can detect that it was committed."""

    name: str
    number: int = 0


class _PartitionDir(NamedTuple):
    """The directory created by one write for one partition."""

    write: str
    partition: str


class Table:
    """The latest version of the table at ``path``. A commit fails if another writer has committed in the meantime.

    ``partitioning`` maps partition column names to the expressions that derive them. Partition values may contain
    only letters, digits, hyphens and underscores. ``options`` are passed to Spark's writer, and to its reader unless
    overridden by ``read_options``. Reading Parquet requires no options.

    With ``count_first``, write tasks are sized by row count rather than compressed size, which bounds memory per task.
    The input is then evaluated more than once, so it should be read from storage or materialized.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Mapping[str, Column] | None = None,
        options: Mapping[str, str] = PARQUET_OPTIONS,
        read_options: Mapping[str, str] | None = None,
        count_first: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._count_first = count_first
        self._partitioning = dict(partitioning or {})
        self._options = options
        self._read_options = {**options, **(read_options or {})}
        self._versions = Folder(spark, f"{path}/_versions")
        self._state = {"version": 0, "schema": None, "parts": [], "steps": {}}
        if versions := self._versions.names():
            self._state = json.loads(self._versions.read_text(versions[-1]))

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self._state["version"] > 0

    def has_done(self, step: Step) -> bool:
        """Return whether this step, or a later one with the same name, has been committed."""
        return self._state["steps"].get(step.name, -1) >= step.number

    def next_step(self, name: str) -> Step:
        """Return the first uncommitted step with this name."""
        return Step(name, self._state["steps"].get(name, -1) + 1)

    def step_for_input(self, name: str, input_id: str) -> Step:
        """Return a one-time step tied to an input. Raises if it was already committed with a different input."""
        step = Step(f"{name}:{input_id}")
        if not self.has_done(step) and any(
            step_name.startswith(f"{name}:") for step_name in self._state["steps"]
        ):
            raise InputChangedError(
                f"{self.path} was begun ({name}) with other input; give a new output folder"
            )
        return step

    def partitions(self) -> set[str]:
        """Return the non-empty partitions as relative paths like ``month=2020-08``."""
        return {part.partition for part in self._parts()}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that rows of ``df`` map to."""
        if not self.partitions():
            return set()
        partition_values = df.select(*self._partitioning.values()).distinct().collect()
        return self.partitions() & {
            "/".join(map("{}={}".format, self._partitioning, values))
            for values in partition_values
        }

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the current data directories, for tools that read the files directly."""
        return self._paths(self._parts(partitions))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later commits don't affect the DataFrame."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._read(self._parts(partitions))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if not self.exists():
            self._commit(schema, [], (), None)

    def append(self, df: DataFrame, step: Step | None = None) -> set[str]:
        """Append rows and return the partitions written to."""
        added_parts = self._write(df)
        self._commit(df.schema, added_parts, (), step)
        return {part.partition for part in added_parts}

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        step: Step | None = None,
        order: Sequence[Column | str] = (),
    ) -> None:
        """Overwrite the given partitions (default: all) with ``df``.

        If ``order`` is given, the output is range-partitioned by it and each file is sorted by it.
        """
        dropped_partitions = self.partitions() if partitions is None else partitions
        self._commit(df.schema, self._write(df, order), dropped_partitions, step)

    def update(self, df: DataFrame, partitions: Collection[str]) -> None:
        """Overwrite only the changed ``partitions``, taking their rows from ``df``, the new state of the whole table."""
        path_segments = (
            concat(lit(f"{name}="), value) for name, value in self._partitioning.items()
        )
        if partitions:
            self.replace(
                df.filter(concat_ws("/", *path_segments).isin(*partitions)), partitions
            )

    def merge(
        self, df: DataFrame, key: Sequence[str], step: Step | None = None
    ) -> None:
        """Upsert rows by ``key``, using null-safe equality.

        The key must determine a row's partition; only partitions that receive rows are rewritten.
        ``df`` is evaluated several times, so it should be materialized.
        """
        affected_partitions = self.partitions_of(df)
        at_most = None
        if affected_partitions:
            existing_df = self.read(affected_partitions)
            at_most = self._count(existing_df.unionByName(df))
            df = null_safe_filter_join(
                existing_df, df.hint("merge"), key, "left_anti", at_most
            ).unionByName(df)
        self._commit(
            df.schema, self._write(df, at_most=at_most), affected_partitions, step
        )

    def _parts(self, partitions: Collection[str] | None = None) -> list[_PartitionDir]:
        parts = map(_PartitionDir._make, self._state["parts"])
        return [
            part for part in parts if partitions is None or part.partition in partitions
        ]

    def _paths(self, parts: Sequence[_PartitionDir]) -> list[str]:
        return [f"{self.path}/{part.write}/{part.partition}" for part in parts]

    def _read(self, parts: Sequence[_PartitionDir]) -> DataFrame:
        schema = StructType.fromJson(self._state["schema"])
        return self.spark.read.load(
            self._paths(parts), schema=schema, **self._read_options
        )

    def _count(self, df: DataFrame) -> int:
        """Return the row count used to size tasks, or 0 to leave sizing to Spark."""
        return df.count() if self._partitioning and self._count_first else 0

    def _write(
        self,
        df: DataFrame,
        order: Sequence[Column | str] = (),
        at_most: int | None = None,
    ) -> list[_PartitionDir]:
        """Write to a new subdirectory in evenly sized files, splitting large partitions across several files.

        ``at_most`` is an upper bound on the row count; passing it avoids a count.
        """
        partition_cols = list(self._partitioning)
        row_count = self._count(df) if at_most is None else at_most
        # A retried task may sum floating-point values in a different order, so they must not affect partitioning.
        non_float_cols = [
            name
            for name, dtype in df.dtypes
            if "double" not in dtype and "float" not in dtype
        ]
        df = df.withColumns(self._partitioning)
        if order or not fits_single_task(row_count):
            # Break ties by source partition ID so that a large group of equal rows can span several ranges.
            repartition_args = [*partition_cols, *order, "origin"]
            if not fits_single_task(row_count):
                repartition_args = [
                    estimate_task_count(self.spark, row_count),
                    *repartition_args,
                    F.hash("origin", *non_float_cols),
                ]
            repartitioned_df = df.withColumn(
                "origin", spark_partition_id()
            ).repartitionByRange(*repartition_args)
            df = repartitioned_df.drop("origin").sortWithinPartitions(
                *partition_cols, *order
            )
        elif partition_cols:
            df = df.hint("rebalance", *partition_cols)
        write_id = f"write-{uuid.uuid4().hex}"
        df.write.save(
            f"{self.path}/{write_id}", partitionBy=partition_cols, **self._options
        )

        partitions, write_dir = [""], Folder(self.spark, f"{self.path}/{write_id}")
        for _ in partition_cols:
            partitions = [
                f"{parent}/{name}"
                for parent in partitions
                for name in write_dir.names(parent)
            ]
        return [
            _PartitionDir(write_id, partition.lstrip("/")) for partition in partitions
        ]

    def _commit(
        self,
        schema: StructType,
        added_parts: list[_PartitionDir],
        dropped_partitions: Collection[str],
        step: Step | None,
    ) -> None:
        state = {
            "version": self._state["version"] + 1,
            "schema": StructType(
                [field for field in schema if field.name not in self._partitioning]
            ).jsonValue(),
            "parts": [
                part
                for part in self._parts()
                if part.partition not in dropped_partitions
            ]
            + added_parts,
            "steps": self._state["steps"] | ({step.name: step.number} if step else {}),
        }
        self._versions.create_text(f"{state['version']:012d}.json", json.dumps(state))
        self._state = state
