"""Pipeline stages for scaling, capping, binning and PCA of numeric columns."""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import batched

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.columns import as_double, literal
from holdfast.functions.numeric import count_edges_below
from holdfast.ml.stage import BaseEstimator, BaseTransformer
from holdfast.operators.quantiles import column_quantiles, count_by_value
from holdfast.operators.rows import known, melt

# Whole-stage codegen supports up to 100 aggregation buffer fields, and each column's mean and stddev use seven.
_COLUMNS_PER_AGGREGATE = 14


def _is_non_constant(name: str) -> str:
    return f"min({as_double(name)}) < max({as_double(name)})"


def exact_mean(name: str) -> str:
    """Return a SQL expression for a column's mean.

    Averaging identical doubles can introduce rounding error, so a constant column returns its value directly.
    """
    return (
        f"if({_is_non_constant(name)}, avg({as_double(name)}), min({as_double(name)}))"
    )


def _stddev_or_one(name: str) -> str:
    return f"if({_is_non_constant(name)}, stddev_pop({as_double(name)}), 1D)"


def compute_column_stats(
    df: DataFrame, columns: Sequence[str], *agg_funcs: Callable[[str], str]
) -> dict[str, list]:
    """Compute a list of statistics per column, one for each of ``agg_funcs``.

    Each function maps a column name to a SQL aggregate expression of type double. Wide tables are split
    into several aggregations that run in a single job, each reading only its own columns.
    """

    def build_stats_expr(name: str) -> str:
        return f"struct({literal(name)} AS name, array({', '.join(agg_func(name) for agg_func in agg_funcs)}) AS figures)"

    stats_dfs = [
        df.agg(F.expr(f"array({', '.join(map(build_stats_expr, column_batch))})"))
        for column_batch in batched(dict.fromkeys(columns), _COLUMNS_PER_AGGREGATE)
    ]
    return (
        dict(
            entry
            for (batch_stats,) in reduce(DataFrame.union, stats_dfs).collect()
            for entry in batch_stats
        )
        if stats_dfs
        else {}
    )


@dataclass
class StandardScalerModel(BaseTransformer):
    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        def standardize(name: str) -> Column:
            return F.expr(
                f"({as_double(name)} - {literal(self.means[name])}) / {literal(self.deviations[name])}"
            )

        return df.withColumns({name: standardize(name) for name in self.means})

    def original(self, name: str, scaled: Column) -> Column:
        """Convert a standardized value of column ``name`` back to its original scale."""
        return scaled * self.deviations[name] + self.means[name]

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: self.original(name, F.col(name)) for name in self.means}
        )


@dataclass
class StandardScaler(BaseEstimator):
    """Center columns and divide by their population standard deviation.

    Constant columns become 0, and nulls are preserved.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> StandardScalerModel:
        stats = compute_column_stats(df, self.columns, exact_mean, _stddev_or_one)
        return StandardScalerModel(
            {name: mean for name, (mean, _) in stats.items()},
            {name: stddev for name, (_, stddev) in stats.items()},
        )


@dataclass
class FrequentValueCapperModel(BaseTransformer):
    caps: Mapping[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        def apply_cap(name: str) -> Column:
            value = known(df, name)
            cap = F.lit(self.caps[name]).cast(df.schema[name].dataType)
            return F.when(value > cap, cap).otherwise(value)

        return df.withColumns({name: apply_cap(name) for name in self.caps})


@dataclass
class FrequentValueCapper(BaseEstimator):
    """Cap each column at the largest value that occurs in more than ``more_than`` training rows, if there is one."""

    columns: Sequence[str]
    more_than: int = 20

    def _fit(self, df: DataFrame) -> FrequentValueCapperModel:
        counts_df = count_by_value(
            melt(df, self.columns, as_type="double").dropna(), ["measure"]
        )
        return FrequentValueCapperModel(
            dict(
                counts_df.filter(F.col("copies") > self.more_than)
                .groupBy("measure")
                .max("value")
                .collect()
            )
        )


@dataclass
class QuantileBinnerModel(BaseTransformer):
    column: str
    output: str
    edges: Sequence[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        bin_index = (
            count_edges_below(known(df, self.column), self.edges)
            if self.edges
            else F.lit(None).cast("int")
        )
        return df.withColumn(self.output, bin_index)


@dataclass
class QuantileBinner(BaseEstimator):
    """Discretize a column into right-closed, equal-frequency bins fitted on the training data and indexed from 0.

    Duplicate edges are dropped, and values outside the training range fall into the first or last bin.
    """

    column: str
    output: str
    bins: int = 6

    def _fit(self, df: DataFrame) -> QuantileBinnerModel:
        probabilities = [Fraction(k, self.bins) for k in range(1, self.bins)]
        return QuantileBinnerModel(
            self.column,
            self.output,
            sorted(
                set(column_quantiles(df, [self.column], probabilities)[self.column])
            ),
        )


@dataclass
class PrincipalComponentsModel(BaseTransformer):
    columns: Sequence[str]
    loadings: Mapping[str, Sequence[float]]

    def _transform(self, df: DataFrame) -> DataFrame:
        def project(component: Sequence[float]) -> Column:
            return reduce(
                operator.add,
                (
                    F.col(name) * loading
                    for name, loading in zip(self.columns, component)
                ),
            )

        return df.withColumns(
            {output: project(component) for output, component in self.loadings.items()}
        )


@dataclass
class PrincipalComponents(BaseEstimator):
    """Project columns onto their leading principal components, one per name in ``outputs``.

    The columns must be centered and have no missing values. Each component's sign is chosen so that its
    largest-magnitude loading is positive, which keeps the projection from flipping between runs.
    """

    columns: Sequence[str]
    outputs: Sequence[str] = ("x", "y")

    def _fit(self, df: DataFrame) -> PrincipalComponentsModel:
        vectors_df = df.select(array_to_vector(F.array(*self.columns)).alias("vector"))
        if len(vectors_df.take(2)) < 2:
            components = np.eye(len(self.outputs), len(self.columns))
        else:
            components = (
                PCA(k=len(self.outputs), inputCol="vector", outputCol="projected")
                .fit(vectors_df)
                .pc.toArray()
                .T
            )
        loadings = [
            (component * np.sign(component[np.abs(component).argmax()])).tolist()
            for component in components
        ]
        return PrincipalComponentsModel(self.columns, dict(zip(self.outputs, loadings)))
