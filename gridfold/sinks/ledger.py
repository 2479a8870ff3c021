"""Load tracking that distinguishes reruns from new input, making loads idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridfold.runtime import null_safe_filter_join, materialize_for_join
from gridfold.sinks.series_tables import SeriesTables
from gridfold.sinks.table import Table


class LoadLedger:
    """Tracks the origins of the rows loaded into a family's tables.

    An ``origin`` identifies an input, such as a file, by its content, so a corrected file is a new origin. Origins are
    written ahead of their rows under the load number, and only take effect once the tables have committed that load.
    """

    def __init__(self, path: str, tables: SeriesTables):
        self._tables = tables
        self._step = tables.next_step("load")
        self._origins = Table(tables.spark, path, {"load": col("number")})

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose origin was already loaded and is still fully present, and the rest."""
        if not self._origins.exists():
            return df.limit(0), df
        committed_origins = self._origins.read().filter(
            col("number") < self._step.number
        )
        seen_df = df.join(committed_origins, "origin", "left_semi")
        purged_df = null_safe_filter_join(
            seen_df,
            self._tables.rivals_of(seen_df).hint("merge"),
            self._tables.family.key,
            "left_anti",
        )
        loaded_origins = materialize_for_join(
            seen_df.select("origin").subtract(purged_df.select("origin"))
        )
        return df.join(loaded_origins, "origin", "left_semi"), df.join(
            loaded_origins, "origin", "left_anti"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the tables and record their non-null origins."""
        origins_df = (
            df.select("origin")
            .dropna()
            .distinct()
            .withColumn("number", lit(self._step.number))
        )
        self._origins.replace(origins_df, [f"load={self._step.number}"])
        self._tables.append(df, self._step)
