"""Read and write result tables as CSV, JSON and Parquet with lossless round trips."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tillcast.sources.csv_text import CSV_OPTIONS

# The names of the four tables in a results directory.
DAILY_SALES = "daily_sales"
REVENUE_HOLDOUT = "lr_test_predictions"
GROWTH_HOLDOUT = "logr_test_predictions"
FORECAST = "future_lr_predictions"

# Spark reads empty strings as null unless nullValue is set, so use a Unicode noncharacter for it.
_READ_OPTIONS = CSV_OPTIONS | {"enforceSchema": False, "nullValue": "\uffff"}
# Spark's CSV writer trims whitespace from every field by default.
WRITE_OPTIONS = CSV_OPTIONS | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class ResultsFolder:
    """Output paths of the forecast job."""

    root: str

    def table(self, name: str) -> str:
        """Return the directory of one of the four CSV tables."""
        return f"{self.root}/{name}"

    @property
    def revenue_model(self) -> str:
        return f"{self.root}/models/lr_model"

    @property
    def growth_model(self) -> str:
        return f"{self.root}/models/logr_model"

    @property
    def metadata(self) -> str:
        return f"{self.root}/models/metadata.json"

    @property
    def metrics(self) -> str:
        return f"{self.root}/models/metrics.json"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"


def write_csv(table: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with headers, overwriting by default. File names sort in row order."""
    table.write.csv(path, mode=mode, **WRITE_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a directory written by :func:`write_csv` from a table with the given schema."""
    # Only string columns can contain newlines. Without multiLine, the files stay splittable.
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    return spark.read.csv(path, schema, multiLine=has_string_columns, **_READ_OPTIONS)


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the table as Parquet and return a DataFrame that reads it back."""
    table.write.parquet(path, mode="overwrite")
    return table.sparkSession.read.schema(table.schema).parquet(path)


def write_json(table: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the table as JSON Lines and return a DataFrame that reads it back."""
    table.write.json(path, mode="overwrite", ignoreNullFields=False)
    return read_json(table.sparkSession, path, table.schema)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON records with the given schema, failing on any malformed record."""
    return spark.read.json(path, schema, mode="FAILFAST")
