"""Named CSV datasets with header rows."""

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridfold.runtime import union_all
from gridfold.sinks.table import Step, Table

# Quotes are escaped by doubling, whitespace is kept, dates are ISO, nulls are empty fields and empty strings are quoted.
_CSV_OPTIONS = {
    "format": "csv",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "multiLine": "true",
    "enforceSchema": "false",
}

# The reader parses both this sentinel and empty fields as null. With the default, it would also parse "" as null.
_CSV_READ_OPTIONS = {"nullValue": "\uffff"}


class CsvDatasets:
    """Datasets that share a schema, each stored as a ``dataset=<name>`` directory of CSV files with headers."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(
            spark,
            path,
            {"dataset": col("dataset")},
            _CSV_OPTIONS,
            _CSV_READ_OPTIONS,
            count_first=True,
        )

    def exists(self) -> bool:
        """Return whether the datasets have been written."""
        return self._table.exists()

    def replace(
        self,
        df: DataFrame,
        dataset: Column,
        columns: Sequence[str],
        name_filter: Callable[[str], bool] | None = None,
        step: Step | None = None,
    ) -> "CsvDatasets":
        """Write each row to the dataset named by ``dataset``, unless ``step`` has already completed.

        Existing datasets are replaced atomically: all of them, or only those matching ``name_filter``.
        """
        if not (step and self._table.has_done(step)):
            self._table.replace(
                df.select(*columns, dataset.alias("dataset")),
                self._partitions(name_filter),
                step,
            )
        return self

    def folders(self) -> dict[str, str]:
        """Return the current directory of each dataset, keyed by dataset name."""
        return {
            _parse_dataset_name(name): self._table.folders([name])[0]
            for name in self._partitions()
        }

    def read(self, name_filter: Callable[[str], bool] | None = None) -> DataFrame:
        """Read all or matching datasets with their original column types and a leading ``dataset`` column."""
        datasets = {
            _parse_dataset_name(name): self._table.read([name])
            for name in self._partitions(name_filter) or [""]
        }
        return union_all(
            [
                df.select(lit(name).alias("dataset"), "*")
                for name, df in datasets.items()
            ]
        )

    def _partitions(
        self, name_filter: Callable[[str], bool] | None = None
    ) -> list[str]:
        return sorted(
            name
            for name in self._table.partitions()
            if not name_filter or name_filter(_parse_dataset_name(name))
        )


def _parse_dataset_name(partition: str) -> str:
    return unquote(partition.removeprefix("dataset="))
