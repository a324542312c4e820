"""Append-only log of hyperparameter search trials."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.trials import COMPLETE
from holdfast.sources import storage, versions
from holdfast.sources.tables import create_local_table

TRIAL_COLUMNS = (
    "trial_id bigint, study_name string, state string, score double, "
    "params array<struct<name: string, value: double>>, started_at timestamp, finished_at timestamp"
)


class TrialLog:
    """File-based trial log for one study. Trials are committed individually, so completed ones survive a crash."""

    def __init__(self, spark: SparkSession, path: str, study: str):
        self.spark, self.study = spark, study
        self._inherited = f"{path}/{study}/inherited"
        self._added = f"{path}/{study}/added"

    def start(self, history_df: DataFrame) -> None:
        """Seed the log with this study's trials from a table of all studies. No-op if already initialized."""
        if versions.find_latest(self.spark, self._inherited):
            return
        with versions.publish(self.spark, self._inherited) as version_dir:
            history_df.filter(F.col("study_name") == self.study).write.parquet(
                version_dir
            )
            last_id = history_df.agg(F.coalesce(F.max("trial_id"), F.lit(0))).first()[0]
            storage.write_bytes(
                self.spark, f"{version_dir}/_last_id", str(last_id).encode()
            )

    def added_count(self) -> int:
        return len(versions.list_published(self.spark, self._added))

    def next_id(self) -> int:
        """Return the next trial ID, counting up from the maximum ID across all studies at initialization."""
        last_id = storage.read_bytes(
            self.spark, f"{versions.find_latest(self.spark, self._inherited)}/_last_id"
        )
        return int(last_id) + self.added_count() + 1

    def append(
        self,
        trial_id: int,
        score: float | None,
        params: Mapping[str, float],
        started_at: datetime,
    ) -> None:
        """Append a completed trial, using the current time as ``finished_at``."""
        param_entries = [
            {"name": name, "value": float(value)} for name, value in params.items()
        ]
        record = (
            trial_id,
            self.study,
            COMPLETE,
            score,
            param_entries,
            started_at,
            datetime.now(UTC),
        )
        with versions.publish(self.spark, self._added) as version_dir:
            create_local_table(self.spark, [record], TRIAL_COLUMNS).write.parquet(
                version_dir
            )

    def read(self) -> DataFrame:
        """Return all trials, with ``is_new`` flagging those appended after initialization."""
        if not versions.find_latest(self.spark, self._inherited):
            raise FileNotFoundError(f"No trial log at {self._inherited}")

        def read_trials(root: str) -> DataFrame:
            return self.spark.read.schema(TRIAL_COLUMNS).parquet(
                *versions.list_published(self.spark, root).values()
            )

        inherited_df = read_trials(self._inherited).withColumn("is_new", F.lit(False))
        return inherited_df.unionByName(
            read_trials(self._added).withColumn("is_new", F.lit(True))
        )
