"""Impute missing incomes and ages, and evaluate imputation quality."""

from fractions import Fraction
from functools import partial

from pyspark.ml import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.functions.numeric import clip
from holdfast.functions.text import replace_values
from holdfast.ml.encoding import OrdinalEncoder
from holdfast.ml.imputation import ForestImputer, MedianImputer, NeighborImputer
from holdfast.operators.distributions import density_curves, compute_histograms
from holdfast.operators.quantiles import summarize, count_by_value
from holdfast.operators.rows import melt, fill_missing_names
from holdfast.operators.sampling import holdout_mask
from holdfast.plans.features import fit_and_transform
from holdfast.session import run_concurrently
from holdfast.sources.storage import checkpoint
from holdfast.sources.tables import create_local_table
from holdfast.telecom.customers import (
    INCOME,
    LOCATION,
    NO_INTERNET,
    SERVICE,
    STATUS,
    load_all_customers,
    load_labelled_customers,
    filter_labelled,
    with_coordinates,
)
from holdfast.telecom.features import AGE_PREDICTORS
from holdfast.telecom.schema import INTERNET_TYPES, KEY, NO_YES, TARGET
from holdfast.telecom.workspace import Workspace

ADULT_AGE_RANGE = (18.0, 80.0)
_INCOME_INPUTS = ["latitude", "longitude", "median_income"]


def _build_age_imputer(bounds: tuple[float, float] | None = None) -> Pipeline:
    encoder = OrdinalEncoder(
        {"senior": NO_YES, "dependents": NO_YES, "internet_type": INTERNET_TYPES}
    )
    return Pipeline(
        stages=[encoder, ForestImputer("age", AGE_PREDICTORS, KEY, bounds=bounds)]
    )


def _select_age_inputs(customers: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the key, age and predictors from raw or cleaned customers, normalising the no-internet label."""
    normalized = customers.withColumn(
        "internet_type", replace_values("internet_type", {NO_INTERNET: "None"})
    )
    return checkpoint(
        normalized.select(
            KEY,
            "age",
            *AGE_PREDICTORS,
            F.isnull("age").alias("was_missing"),
            *extra_cols
        )
    )


def build_imputation_variants(
    imputed: DataFrame, column: str, was_missing: Column
) -> DataFrame:
    """Split an imputed column into ``observed``, ``imputed`` and ``completed``, and add a ``median_filled`` baseline."""
    variants = checkpoint(
        imputed.select(
            F.when(~was_missing, F.col(column)).alias("observed"),
            F.when(was_missing, F.col(column)).alias("imputed"),
            F.col(column).alias("completed"),
        )
    ).withColumn("median_filled", F.col("observed"))
    return MedianImputer(["median_filled"]).fit(variants).transform(variants)


def income_sets(customers: DataFrame) -> DataFrame:
    """Impute area income and return its variants (see `build_imputation_variants`). Requires parsed coordinates."""
    inputs = checkpoint(customers.select(KEY, *_INCOME_INPUTS))
    imputed = (
        NeighborImputer("median_income", KEY, origin="origin")
        .fit(inputs)
        .transform(inputs)
    )
    return build_imputation_variants(
        imputed, "median_income", F.col("origin") != "observed"
    )


def age_sets(customers: DataFrame) -> DataFrame:
    """Impute age, clipping imputed values to `ADULT_AGE_RANGE`, and return its variants (see `build_imputation_variants`)."""
    inputs = _select_age_inputs(customers)
    return build_imputation_variants(
        _build_age_imputer(ADULT_AGE_RANGE).fit(inputs).transform(inputs),
        "age",
        F.col("was_missing"),
    )


def describe_sets(sets: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and quartiles for each imputation variant."""
    summary = summarize(
        count_by_value(melt(sets, sets.columns, name="value_set"), ["value_set"]),
        ["value_set"],
    )
    return fill_missing_names(summary, "value_set", sets.columns, {"n": 0})


def chart_sets(sets: DataFrame) -> DataFrame:
    """Compute ``histogram`` and ``density`` chart points and the sample size ``n`` for each imputation variant."""
    histograms = compute_histograms(sets, sets.columns).select(
        "measure", F.lit("histogram"), "bin", "lower_edge", "count"
    )
    densities = density_curves(sets, sets.columns).select(
        "measure", F.lit("density"), "grid_point", "x", "density"
    )
    sample_size = F.sum(F.when(F.col("chart") == "histogram", F.col("y"))).over(
        Window.partitionBy("value_set")
    )
    points = histograms.union(densities).toDF("value_set", "chart", "point", "x", "y")
    return points.select(
        "value_set", "chart", "point", sample_size.cast("long").alias("n"), "x", "y"
    )


def charts_of_sets(incomes: DataFrame, ages: DataFrame) -> DataFrame:
    """Union the `chart_sets` output for `income_sets` and `age_sets`, clipping completed ages to `ADULT_AGE_RANGE`."""

    def build_charts(measure: str, sets: DataFrame) -> DataFrame:
        return chart_sets(sets).select(F.lit(measure).alias("measure"), "*")

    clipped_ages = ages.withColumn("completed", clip("completed", *ADULT_AGE_RANGE))
    tasks = [
        partial(build_charts, "median_income", incomes),
        partial(build_charts, "age", clipped_ages),
    ]
    return DataFrame.union(*run_concurrently(incomes.sparkSession, tasks))


def imputation_charts(customers: DataFrame) -> DataFrame:
    """Build income and age imputation charts for customers with parsed coordinates. See `imputation_distributions`."""
    tasks = [
        partial(build_variants, customers) for build_variants in (income_sets, age_sets)
    ]
    return charts_of_sets(*run_concurrently(customers.sparkSession, tasks))


def refill_hidden_ages(
    customers: DataFrame, share: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Hold out a fraction of the known ages and return them with ``forest`` and ``median`` imputations fitted on the rest."""
    senior_group = F.when(F.col("senior").isin(NO_YES), F.col("senior")).otherwise(
        "other"
    )
    inputs = _select_age_inputs(
        customers.dropna(subset="age"), senior_group.alias("senior_group")
    )
    is_holdout = holdout_mask(inputs, KEY, share)
    masked_age = F.when(~is_holdout, F.col("age"))
    masked = inputs.withColumns(
        {"true_age": F.col("age"), "age": masked_age, "median": masked_age}
    )
    model = Pipeline(
        stages=[MedianImputer(["median"]), _build_age_imputer(ADULT_AGE_RANGE)]
    ).fit(masked)
    imputed = model.transform(masked.filter(is_holdout))
    return imputed.select(
        KEY, "senior_group", "true_age", F.col("age").alias("forest"), "median"
    )


def true_against_imputed(refilled: DataFrame) -> DataFrame:
    """Count the rows from `refill_hidden_ages` by senior status, true age and rounded forest-imputed age."""
    group_cols = [
        F.col("senior_group").alias("senior"),
        "true_age",
        F.rint("forest").cast("int").alias("imputed_age"),
    ]
    return refilled.groupBy(*group_cols).agg(F.count("*").alias("customers"))


def errors_by_age_band(refilled: DataFrame) -> DataFrame:
    """Compute RMSE and MAE for each imputation method in `refill_hidden_ages`, per true age band and overall."""
    true_age = F.col("true_age")
    band = (
        F.when(true_age <= 30, "up_to_30")
        .when(true_age <= 60, "31_to_60")
        .otherwise("over_60")
    )
    error = F.col("fill") - true_age
    return (
        melt(
            refilled,
            ["forest", "median"],
            keep=["true_age"],
            name="method",
            value="fill",
        )
        .withColumn("band", F.explode(F.array(band, F.lit("all"))))
        .groupBy("method", "band")
        .agg(
            F.count("*").alias("hidden"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
        )
    )


def knn_impute_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing area incomes from the five nearest labelled customers. Publishes the fitted imputer."""
    workspace = Workspace(spark, data_dir)
    customers = with_coordinates(
        load_all_customers(workspace, LOCATION, STATUS, INCOME)
    )
    imputer = NeighborImputer("median_income", KEY, origin="origin")
    imputed = fit_and_transform(
        workspace, "knn_impute_income", imputer, customers, _INCOME_INPUTS
    )
    return imputed.select(KEY, "median_income", "origin")


def income_imputation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how KNN imputation shifts the income distribution, compared with median imputation."""
    customers = with_coordinates(
        load_labelled_customers(Workspace(spark, data_dir), LOCATION, INCOME)
    )
    return describe_sets(income_sets(customers))


def forest_impute_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ages with a random forest trained on five usage and household features.

    Publishes the fitted imputer and its feature importances.
    """
    workspace = Workspace(spark, data_dir)
    inputs = _select_age_inputs(load_all_customers(workspace, SERVICE, STATUS), TARGET)
    model = _build_age_imputer().fit(filter_labelled(inputs))
    return workspace.publish(
        "forest_impute_age",
        model=model,
        importances=create_local_table(
            spark,
            model.stages[-1].importances.items(),
            "feature string, importance double",
        ),
        ages=model.transform(inputs).select(
            KEY, "was_missing", F.col("age").alias("age_filled")
        ),
    )["ages"]


def age_imputation_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how random forest imputation shifts the age distribution, compared with median imputation."""
    return describe_sets(
        age_sets(load_labelled_customers(Workspace(spark, data_dir), SERVICE))
    )


def age_imputation_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the known ages and compare random forest and median imputation errors by age band.

    Publishes each held-out customer with the true age and both imputed values.
    """
    workspace = Workspace(spark, data_dir)
    holdout = refill_hidden_ages(load_labelled_customers(workspace, SERVICE))
    return errors_by_age_band(
        workspace.publish("age_imputation_error", hidden_ages=holdout)["hidden_ages"]
    )


def age_imputation_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers held out by `age_imputation_error` by true and imputed age, to show where errors occur."""
    return true_against_imputed(
        refill_hidden_ages(load_labelled_customers(Workspace(spark, data_dir), SERVICE))
    )


def imputation_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms and densities of area income and age before and after imputation, with a median baseline."""
    customers = load_labelled_customers(
        Workspace(spark, data_dir), LOCATION, SERVICE, INCOME
    )
    return imputation_charts(with_coordinates(customers))
