"""Access to the input tables and versioned outputs of jobs."""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from holdfast.session import run_concurrently
from holdfast.sources import storage, versions
from holdfast.sources.tables import fingerprint, read_table
from holdfast.telecom.schema import CUSTOMER_TABLES, KEY, TABLES

OUTPUT_SETTING = "spark.holdfast.output.dir"
BUCKETED_SETTING = "spark.holdfast.bucketed.database"


class Workspace:
    """Reads input tables from ``data_dir`` and publishes job outputs.

    Each table is a Parquet file or directory named ``<name>.parquet``. A job publishes `versions` to its own
    directory under ``spark.holdfast.output.dir``, or under the application's shared scratch directory if unset.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.data_dir}/{table_name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table, preferring an up-to-date bucketed copy. Fail fast on a missing or mistyped column."""
        if (
            name in CUSTOMER_TABLES
            and (bucketed_table := self._bucketed_name(name))
            and self.spark.catalog.tableExists(bucketed_table)
        ):
            return self.spark.table(bucketed_table)
        return read_table(self.spark, self.path(name), TABLES[name])

    def bucket(self, num_buckets: int) -> None:
        """Copy the customer tables into the catalog, bucketed by customer, so that jobs join them without a shuffle.

        The copies are written to the database named by ``spark.holdfast.bucketed.database``. Each table name
        includes a fingerprint of the source files, so a stale copy is ignored as soon as those change.
        """
        if not self.spark.conf.get(BUCKETED_SETTING, None):
            raise RuntimeError(
                f"Set {BUCKETED_SETTING} to the database that is to hold the bucketed tables."
            )
        for name in CUSTOMER_TABLES:
            writer = (
                self.table(name)
                .repartition(num_buckets, KEY)
                .write.bucketBy(num_buckets, KEY)
                .sortBy(KEY)
            )
            writer.saveAsTable(
                self._bucketed_name(name), format="parquet", mode="ignore"
            )

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return dict(
            zip(
                names,
                run_concurrently(
                    self.spark, [partial(self.table, name) for name in names]
                ),
            )
        )

    def output(self, job: str) -> str:
        """Return the directory that contains a job's output versions."""
        root = (
            self.spark.conf.get(OUTPUT_SETTING, None)
            or f"{storage.shared_dir(self.spark)}/outputs"
        )
        return f"{root}/{job}"

    @contextmanager
    def publishing(self, job: str, made_from: Collection[str] = ()) -> Iterator[str]:
        """Yield a job's next version directory. List its input tables in ``made_from`` to let later jobs `reuse` it."""
        input_marker = self.stamp(made_from) if made_from else None
        with versions.publish(self.spark, self.output(job)) as version_dir:
            yield version_dir
            if input_marker:
                storage.write_bytes(self.spark, f"{version_dir}/{input_marker}")

    def publish(
        self, job: str, made_from: Collection[str] = (), **parts: DataFrame | MLWritable
    ) -> dict[str, DataFrame]:
        """Publish tables and fitted stages together as a job's next version, and return the tables read back."""
        with self.publishing(job, made_from) as version_dir:
            return versions.write_parts(self.spark, version_dir, parts)

    def reuse(
        self,
        job: Callable[[SparkSession, str], DataFrame],
        made_from: Collection[str],
        publish_fn: Callable[[], object] | None = None,
    ) -> str:
        """Return an upstream job's output directory, running the job first if its output is missing or stale.

        If the job does more work after publishing, pass ``publish_fn`` to run only the step that publishes.
        """
        publish_fn = publish_fn or partial(job, self.spark, self.data_dir)
        root = self.output(job.__name__)
        input_marker = self.stamp(made_from)
        if not versions.find_latest(self.spark, root, holding=input_marker):
            publish_fn()
        if version_dir := versions.find_latest(self.spark, root, holding=input_marker):
            return version_dir
        raise RuntimeError(
            f"The tables in {self.data_dir} changed while {job.__name__} was running."
        )

    def stamp(self, table_names: Collection[str]) -> str:
        """Return a marker file name that changes whenever any of the tables' files change."""
        return f"_inputs-{fingerprint(self.spark, [self.path(name) for name in table_names])}"

    def _bucketed_name(self, table_name: str) -> str | None:
        database = self.spark.conf.get(BUCKETED_SETTING, None)
        return (
            database
            and f"{database}.{table_name}_{fingerprint(self.spark, [self.path(table_name)])}"
        )
