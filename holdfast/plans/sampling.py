"""Splitting and sampling of the labelled customers for training and validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.operators.rates import class_balance
from holdfast.operators.sampling import fold_number, sample_by_class, with_split
from holdfast.sources.storage import checkpoint
from holdfast.telecom.customers import load_labelled_customers
from holdfast.telecom.schema import KEY, TARGET
from holdfast.telecom.workspace import Workspace


def _load_targets(workspace: Workspace) -> DataFrame:
    return checkpoint(load_labelled_customers(workspace).select(KEY, TARGET))


def split_customers(workspace: Workspace) -> DataFrame:
    """Return each customer's key, target and split.

    The split depends only on the keys and targets, so it is the same for every job.
    """
    return with_split(_load_targets(workspace), KEY, TARGET)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an 80/15/5 train/dev/test split, stratified so that each split has the same churn rate."""
    workspace = Workspace(spark, data_dir)
    return workspace.publish("stratified_split", assignment=split_customers(workspace))[
        "assignment"
    ]


def stratified_sample(spark: SparkSession, data_dir: str, size: int = 32) -> DataFrame:
    """Draw a small sample that preserves the overall churn rate, to sanity-check that a model can learn."""
    sample = sample_by_class(
        _load_targets(Workspace(spark, data_dir)), KEY, TARGET, size
    )
    return sample.select(F.col("draw").cast("int"), KEY, TARGET)


def stratified_folds(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Assign customers to stratified folds for cross-validation."""
    customers = _load_targets(Workspace(spark, data_dir))
    return customers.withColumn("fold", fold_number(customers, KEY, TARGET, folds))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class weights and prior log-odds that compensate for churners being the minority class."""
    return class_balance(load_labelled_customers(Workspace(spark, data_dir)))
