"""Time series storage: one table per family and zone type."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    desc,
    expr,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from gridfold.catalog import SATELLITE_VARIABLES, ZONE_TYPES
from gridfold.functions.values import all_not_null
from gridfold.identity import fingerprint
from gridfold.operators.screening import conform_to_schema, conform_to_schema_strict
from gridfold.runtime import (
    copartition_by_key,
    null_safe_filter_join,
    fits_broadcast,
    materialize_for_join,
    row_bytes,
)
from gridfold.schemas import TableFamily
from gridfold.sinks.table import Step, Table
from gridfold.storage import Folder

_OTHER_ZONE_TYPES = "other"
_LAYER_KEY = ("zone_type", "variable", "date")


class SeriesTables:
    """The tables of one family. They share a version history, so a multi-table change is a single commit.

    Each table is partitioned into shards by decade and by source (satellite or climate), so a purge or a
    merge of recent months can prune most partitions. Rows with unknown zone types, if a job allows any,
    go to one additional table.
    """

    def __init__(self, spark: SparkSession, root: str, family: TableFamily):
        self.spark, self.family = spark, family
        zone_type = col("zone_type")
        variable = col("variable")
        source = when(variable.isin(*SATELLITE_VARIABLES), "satellite").otherwise(
            "climate"
        )
        partitioning = {
            "table": when(zone_type.isin(*ZONE_TYPES), zone_type).otherwise(
                _OTHER_ZONE_TYPES
            ),
            "shard": concat_ws("-", source, expr("year(date) div 10 * 10")),
        }
        self._table = Table(
            spark, f"{root}/{family.name}", partitioning, count_first=True
        )
        self._table.create(StructType.fromDDL(family.schema))

    def read(self, *zone_types: str) -> DataFrame:
        """Read the tables of the given zone types (default: all)."""
        if not zone_types:
            return self._table.read()
        prefixes = tuple(
            f"table={name if name in ZONE_TYPES else _OTHER_ZONE_TYPES}/"
            for name in zone_types
        )
        partitions = [
            partition
            for partition in self._table.partitions()
            if partition.startswith(prefixes)
        ]
        return self._table.read(partitions).filter(col("zone_type").isin(*zone_types))

    def rivals_of(self, df: DataFrame) -> DataFrame:
        """Return the existing rows whose keys could conflict with ``df``: those with the same zone type, variable and date.

        Only these rows are shuffled to check a load's keys, regardless of how much history the tables hold.
        """
        if self.is_empty():
            return self.read()
        layer_keys = materialize_for_join(df.select(*_LAYER_KEY).distinct())
        return null_safe_filter_join(
            self._table.read(self._table.partitions_of(layer_keys)),
            layer_keys,
            _LAYER_KEY,
            "left_semi",
        )

    def read_with(self, annotations_df: DataFrame, *zone_types: str) -> DataFrame:
        """Read the tables and left join the materialized ``annotations_df`` on the family's key.

        Annotations too large to broadcast are joined only to rows with the same zone type, variable and date, in tasks
        of bounded size. The rest of the history is neither shuffled nor sorted.
        """
        df = self.read(*zone_types)
        join_key = list(self.family.key)
        annotation_count, size_bytes = annotations_df.agg(
            count("*"), F.sum(row_bytes(annotations_df))
        ).first()
        if fits_broadcast(size_bytes or 0):
            return df.join(broadcast(annotations_df), join_key, "left")
        layer_keys = materialize_for_join(annotations_df.select(*_LAYER_KEY).distinct())
        has_complete_key = all_not_null(join_key)
        candidates_df, unmatched_df = (
            df.filter(has_complete_key).join(layer_keys, list(_LAYER_KEY), how)
            for how in ("left_semi", "left_anti")
        )
        candidates_df, annotations_df = copartition_by_key(
            join_key,
            candidates_df.count() + annotation_count,
            candidates_df,
            annotations_df,
        )
        joined_df = candidates_df.join(
            annotations_df.hint("merge"), [*join_key, "bucket"], "left"
        ).drop("bucket")
        return joined_df.unionByName(
            unmatched_df.unionByName(df.filter(~has_complete_key)),
            allowMissingColumns=True,
        )

    def fetch_series(self, zone_type: str, zone_id: str, variable: str) -> DataFrame:
        """Return one zone's series, newest first. After ``cluster``, only the row groups containing it are read."""
        predicate = (col("variable") == variable) & (col("id") == zone_id)
        return self.read(zone_type).filter(predicate).orderBy(desc("date"))

    def create_views(self) -> None:
        """Register the current tables as temporary views, with names like ``historical_county``."""
        for zone_type in ZONE_TYPES:
            self.read(zone_type).drop("zone_type").createOrReplaceTempView(
                f"{self.family.name}_{zone_type}"
            )

    def has_done(self, step: Step) -> bool:
        """Return whether rows were appended under this step."""
        return self._table.has_done(step)

    def next_step(self, name: str) -> Step:
        """Return the first uncommitted step with this name."""
        return self._table.next_step(name)

    def is_empty(self) -> bool:
        """Return whether all tables are empty."""
        return not self._table.partitions()

    def adopt(self, existing_df: DataFrame) -> "SeriesTables":
        """Import previously loaded rows as is, exactly once. Raises if called again with different rows."""
        if step := self._adoption(existing_df):
            self._table.append(conform_to_schema(existing_df, self.family), step)
        return self

    def append(self, df: DataFrame, step: Step | None = None) -> None:
        """Append rows to their zone types' tables, matching columns by name. Any overlong label fails the whole call."""
        self._table.append(conform_to_schema_strict(df, self.family), step)

    def upsert(self, df: DataFrame) -> None:
        """Upsert rows, replacing any existing rows with the same key. Keys must be unique and fully non-null."""
        self._table.merge(conform_to_schema_strict(df, self.family), self.family.key)

    def delete_variables(
        self, variables: Collection[str], zone_types: Collection[str]
    ) -> None:
        """Delete all rows of the given variables from the tables of the given zone types."""
        self._rewrite(
            col("variable").isin(*variables) & col("zone_type").isin(*zone_types), None
        )

    def replace_variables(
        self,
        variables: Collection[str],
        df: DataFrame,
        zone_types: Collection[str] = (),
    ) -> None:
        """Delete the variables from the given zone types' tables (default: all) and append ``df`` in the same commit."""
        zone_type_filter = (
            col("zone_type").isin(*zone_types) if zone_types else lit(True)
        )
        self._rewrite(
            col("variable").isin(*variables) & zone_type_filter,
            conform_to_schema_strict(df, self.family),
        )

    def relabel(self, df: DataFrame, has_changed: Column) -> None:
        """Rewrite the shards containing rows with a changed name or id. ``df`` must hold all rows of the tables."""
        self._table.update(
            conform_to_schema(df, self.family),
            self._table.partitions_of(df.filter(has_changed)),
        )

    def cluster(self, existing_df: DataFrame) -> None:
        """Rewrite all rows sorted by variable, id and descending date, importing ``existing_df`` in the same commit."""
        step = self._adoption(existing_df)
        df = (
            self.read().union(conform_to_schema(existing_df, self.family))
            if step
            else self.read()
        )
        self._table.replace(df, step=step, order=("variable", "id", desc("date")))

    def _adoption(self, existing_df: DataFrame) -> Step | None:
        """Return the step that imports ``existing_df``, or None if it was already imported or is read from these tables."""
        input_files = existing_df.inputFiles()
        table_dir = Folder(self.spark, self._table.path)
        if (
            any(map(table_dir.contains, input_files))
            or not input_files
            and existing_df.isEmpty()
        ):
            return None
        step = self._table.step_for_input(
            "adoption", fingerprint(conform_to_schema(existing_df, self.family))
        )
        return None if self.has_done(step) else step

    def _rewrite(self, delete_condition: Column, new_df: DataFrame | None) -> None:
        affected_partitions = self._table.partitions_of(
            self.read().filter(delete_condition)
        )
        retained_df = self._table.read(affected_partitions).filter(
            ~delete_condition | isnull("variable") | isnull("zone_type")
        )
        self._table.replace(
            retained_df if new_df is None else retained_df.unionByName(new_df),
            affected_partitions,
        )
