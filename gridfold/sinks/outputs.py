"""The layout of a job's output directory."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    nullif,
    regexp_extract,
    when,
)

from gridfold.functions.values import nan_to_null, all_not_null
from gridfold.identity import content_digest
from gridfold.operators.observations import STAGED_COLUMNS
from gridfold.operators.screening import validate_batches, validate_rows
from gridfold.runtime import materialize_for_join, new_scratch_dir, run_concurrently
from gridfold.schemas import TableFamily
from gridfold.sinks.csv_datasets import CsvDatasets
from gridfold.sinks.ledger import LoadLedger
from gridfold.sinks.series_tables import SeriesTables
from gridfold.sinks.table import Step, Table

_STAGED_DIR = "extracted"


class Outputs:
    """A job's outputs: the ``future`` and ``historical`` series tables, ``csv/``, ``reports/`` and other named tables."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        self.spark = spark
        self.root = out_dir or new_scratch_dir(spark)

    def table(
        self,
        name: str,
        partitioning: Mapping[str, Column] | None = None,
        count_first: bool = False,
    ) -> Table:
        """Return the named Parquet table, such as ``cells`` or ``reports/refused_rows``."""
        return Table(
            self.spark, f"{self.root}/{name}", partitioning, count_first=count_first
        )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return them as read back from it."""
        table = self.table(name)
        table.replace(rows)
        return table.read()

    def report(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a report of the records a job rejected or skipped, overwriting the previous run's report."""
        return self.save(f"reports/{name}", rows)

    def csv(self, name: str) -> CsvDatasets:
        """Return the named group of CSV datasets."""
        return CsvDatasets(self.spark, f"{self.root}/csv/{name}")

    def series(self, family: TableFamily) -> SeriesTables:
        """Return a family's series tables, creating them empty if they don't exist."""
        return SeriesTables(self.spark, self.root, family)

    def export(
        self, family: TableFamily, rows: DataFrame, zone_types: Collection[str] = ()
    ) -> CsvDatasets:
        """Write series rows as one CSV dataset per zone type, in bulk-load column order.

        Overwrites the datasets of ``zone_types``, or all by default. NaN and empty labels are written as empty fields.
        """
        dataset_col = concat("zone_type", lit(family.csv_suffix))
        selected_datasets = [zone_type + family.csv_suffix for zone_type in zone_types]
        normalized_cols = {label: nullif(label, lit("")) for label in family.labels} | {
            "value": nan_to_null("value")
        }
        return self.csv(family.name).replace(
            rows.withColumns(normalized_cols),
            dataset_col,
            family.csv_columns,
            lambda name: _is_selected(name, selected_datasets),
        )

    def stage(
        self,
        observations: DataFrame,
        zone_types: Collection[str] = (),
        products: Collection[str] = (),
        once_for: str | None = None,
        folder: str = _STAGED_DIR,
    ) -> None:
        """Write observations as ``<zone_type>_<product>`` CSV datasets, overwriting the selected ones, or all by default.

        ``once_for`` is an idempotency key: the call is a no-op if observations were already staged under it.
        """

        def is_selected_dataset(dataset: str) -> bool:
            zone_type, _, product = dataset.rpartition("_")
            return _is_selected(zone_type, zone_types) and _is_selected(
                product, products
            )

        rows = observations.withColumn("value", nan_to_null("value"))
        dataset_col = concat_ws("_", "zone_type", "product")
        self.csv(folder).replace(
            rows,
            dataset_col,
            STAGED_COLUMNS,
            is_selected_dataset,
            Step(once_for) if once_for else None,
        )

    def staged(self, *zone_types: str) -> DataFrame:
        """Read the staged observations of the given zone types (default: all), with ``zone_type`` and ``product``."""
        rows = self.csv(_STAGED_DIR).read(
            lambda dataset: _is_selected(dataset.rpartition("_")[0], zone_types)
        )
        zone_type, product = (
            regexp_extract("dataset", r"(?s)(.*)_(.*)", group) for group in (1, 2)
        )
        return rows.select(
            zone_type.alias("zone_type"), product.alias("product"), *STAGED_COLUMNS
        )

    def load(
        self,
        job: str,
        tables: SeriesTables,
        rows: DataFrame,
        doubtful: DataFrame | None = None,
    ) -> DataFrame:
        """Append and return the materialized rows that pass ``validate_rows``, and report the rejected ones.

        The load is idempotent. A row whose key is fully non-null is rejected if that key already exists. A row with a
        null in its key is never rejected; it needs an ``origin``, which is used to skip it if it was already loaded.
        """
        append = tables.append
        if "origin" in rows.columns:
            ledger = self._ledger(tables)
            has_null_key = ~all_not_null(tables.family.key)
            _, rows = ledger.split(
                rows.withColumn("origin", when(has_null_key, col("origin")))
            )
            append = ledger.append
        validation = validate_rows(
            rows,
            tables.family,
            None if tables.is_empty() else tables.rivals_of(rows),
            doubtful,
        )
        run_concurrently(
            self.spark,
            lambda: append(validation.accepted),
            lambda: self.report(
                f"{job}_refused_rows", validation.refused.drop("origin")
            ),
        )
        return validation.accepted.drop("origin")

    def load_batches(
        self, tables: SeriesTables, rows: DataFrame, batch_key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Append the batches of materialized rows that pass validation. Each batch is all-or-nothing.

        Returns each batch's validation result, and the rows of the batches now in the tables. A batch is identified by
        ``batch_key`` and by its rows' ``origin``, or their content if that column is absent. An already loaded batch keeps
        its result and is skipped. Any other (new, changed, previously rejected or since purged) is validated against the
        current data.
        """
        batch_key = list(batch_key)
        ledger = self._ledger(tables)
        digest_columns = (
            ["origin"] if "origin" in rows.columns else tables.family.columns
        )
        origins_df = materialize_for_join(
            rows.groupBy(*batch_key).agg(
                content_digest(*batch_key, *digest_columns).alias("origin")
            )
        )
        loaded_df, pending_df = ledger.split(
            rows.drop("origin").join(origins_df, batch_key)
        )
        results_df = materialize_for_join(
            validate_batches(
                pending_df, batch_key, tables.family, tables.rivals_of(pending_df)
            )
        )
        accepted_df = pending_df.join(
            results_df.filter("reason IS NULL"), batch_key, "left_semi"
        )
        ledger.append(accepted_df)
        prior_results_df = loaded_df.groupBy(*batch_key).agg(
            count("*").alias("offered_rows")
        )
        return results_df.unionByName(
            prior_results_df, allowMissingColumns=True
        ), accepted_df.unionByName(loaded_df).drop("origin")

    def _ledger(self, tables: SeriesTables) -> LoadLedger:
        return LoadLedger(f"{self.root}/loads/{tables.family.name}_origins", tables)


def _is_selected(name: str, selection: Collection[str]) -> bool:
    """Return whether ``name`` is selected. An empty selection matches everything."""
    return not selection or name in selection
