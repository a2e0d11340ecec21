"""File-based model registry that tracks saved versions and the current model."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillcast.models.pooled import PooledModel, load_model
from tillcast.sources.loads import AppendTable

_DECISION_SCHEMA = "old_rmse double, new_rmse double, promoted boolean"


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned models with a log of promotion ``decisions`` keyed by version number.

    A promotion is committed by a log entry written after the model is saved, and logged models
    are never overwritten. An interrupted run therefore leaves the current model intact.
    """

    spark: SparkSession
    folder: str

    @property
    def decisions(self) -> AppendTable:
        schema = StructType.fromDDL(_DECISION_SCHEMA)
        return AppendTable(self.spark, f"{self.folder}/decisions", schema)

    def current_path(self) -> str | None:
        """Return the path of the latest promoted model, or None if there is none."""
        decisions_df = self.decisions.read_loads(self.decisions.loads())
        version = decisions_df.where("promoted").agg(F.max("load_id")).first()[0]
        return None if version is None else self._path(version)

    def current(self) -> PooledModel | None:
        """Load the latest promoted model, or return None if there is none."""
        path = self.current_path()
        return None if path is None else load_model(path)

    def install(self, model: PooledModel) -> None:
        """Promote ``model`` without comparing it to the current model."""
        self.record(model, promoted=True)

    def record(
        self,
        model: PooledModel,
        promoted: bool,
        old_rmse: float | None = None,
        new_rmse: float | None = None,
    ) -> None:
        """Log the promotion decision, saving ``model`` as the current version if ``promoted``."""
        version = self.decisions.last_load() + 1
        if promoted:
            model.save(self._path(version))
        field_values = zip(self.decisions.schema, (old_rmse, new_rmse, promoted))
        entry_cols = [
            lit(value).cast(field.dataType).alias(field.name)
            for field, value in field_values
        ]
        self.decisions.append(
            version, self.spark.range(1, numPartitions=1).select(entry_cols)
        )

    def _path(self, version: int) -> str:
        return f"{self.folder}/versions/{version}"
