"""Pipeline stages that encode categorical columns and conditions as numeric features."""

import operator
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numeric import indicator, safe_divide
from holdfast.functions.text import ordinal_encode
from holdfast.ml.stage import BaseEstimator, BaseTransformer
from holdfast.operators.joins import join_lookup
from holdfast.operators.ordering import with_rank
from holdfast.operators.rows import melt
from holdfast.sources.storage import materialize


def _melt_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    return melt(
        df, columns, keep=keep, name="feature", value="category", as_type="string"
    )


def _replace_from_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    columns: Sequence[str],
    value_col: str,
    replacement: Column,
) -> DataFrame:
    """Join each column to a ``(feature, category, value_col)`` lookup table and overwrite it with ``replacement``.

    ``replacement`` can reference the looked-up value as ``_entry``.
    """
    for name in columns:
        feature_lookup_df = lookup_df.filter(F.col("feature") == name).select(
            F.col("category").alias(name), F.col(value_col).alias("_entry")
        )
        joined_df = join_lookup(
            df.withColumn(name, F.col(name).cast("string")),
            feature_lookup_df,
            [name],
            null_safe=True,
        )
        df = joined_df.withColumn(name, replacement).drop("_entry")
    return df


@dataclass
class ConditionFlagger(BaseTransformer):
    """Add a 0/1 column for each named SQL condition. Conditions that evaluate to null produce 0."""

    conditions: Mapping[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: indicator(F.expr(condition))
                for name, condition in self.conditions.items()
            }
        )


@dataclass
class OrdinalEncoder(BaseTransformer):
    """Replace each value with its position in the given order. Unknown values become null, or raise if ``strict``."""

    orders: Mapping[str, Sequence[str]]
    strict: bool = False
    unknown_count: str | None = None

    def _code(self, name: str) -> Column:
        code = ordinal_encode(name, self.orders[name])
        if not self.strict:
            return code
        return F.coalesce(
            code,
            F.raise_error(
                F.format_string(f"Unknown value '%s' in column {name}", name)
            ),
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        encoded_df = df.withColumns({name: self._code(name) for name in self.orders})
        if not self.unknown_count:
            return encoded_df
        num_unknown = reduce(
            operator.add, (F.isnull(name).cast("int") for name in self.orders)
        )
        return encoded_df.withColumn(self.unknown_count, num_unknown)


@dataclass
class OneHotEncoder(BaseTransformer):
    """Replace a column with one 0/1 column per listed category. Any other value is encoded as all zeros."""

    column: str
    categories: Sequence[str]

    @property
    def outputs(self) -> list[str]:
        """Sanitized output column names. Names that collide are suffixed with the category index."""
        names = [
            re.sub(r"[\W_]+", "_", f"{self.column} {category}".lower())
            for category in self.categories
        ]
        return [
            name if names.count(name) == 1 else f"{name}__{i}"
            for i, name in enumerate(names)
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        flags = [
            indicator(F.col(self.column) == category) for category in self.categories
        ]
        return df.withColumns(dict(zip(self.outputs, flags))).drop(self.column)


@dataclass
class RareCategoryCollapserModel(BaseTransformer):
    columns: Sequence[str]
    common: DataFrame
    other: str

    def _transform(self, df: DataFrame) -> DataFrame:
        return _replace_from_lookup(
            df,
            self.common,
            self.columns,
            "category",
            F.coalesce("_entry", F.lit(self.other)),
        )


@dataclass
class RareCategoryCollapser(BaseEstimator):
    """Keep categories seen in over ``more_than`` training rows. Rare, unseen and null values become ``other``."""

    columns: Sequence[str]
    more_than: int = 20
    other: str = "OTHER"

    def _fit(self, df: DataFrame) -> RareCategoryCollapserModel:
        counts_df = (
            _melt_categories(df, self.columns)
            .dropna()
            .groupBy("feature", "category")
            .count()
        )
        return RareCategoryCollapserModel(
            self.columns,
            materialize(counts_df.filter(F.col("count") > self.more_than)),
            self.other,
        )


@dataclass
class CategoryIndexerModel(BaseTransformer):
    """Replace categories with the ``code`` column of the ``book`` lookup table. Null and unseen values map to -1."""

    columns: Sequence[str]
    book: DataFrame
    code: str = "sorted_code"

    def _transform(self, df: DataFrame) -> DataFrame:
        return _replace_from_lookup(
            df, self.book, self.columns, self.code, F.coalesce("_entry", F.lit(-1))
        )


@dataclass
class CategoryIndexer(BaseEstimator):
    """Index each column's categories from 0, both in sorted order and in order of first appearance by ``key``."""

    columns: Sequence[str]
    key: str

    def _fit(self, df: DataFrame) -> CategoryIndexerModel:
        lookup_df = (
            _melt_categories(df, self.columns, keep=[self.key])
            .dropna(subset="category")
            .groupBy("feature", "category")
            .agg(F.min(self.key).alias("first_key"), F.count("*").alias("customers"))
        )
        orderings = {"sorted_code": "category", "first_seen_code": "first_key"}
        for code_col, order_col in orderings.items():
            lookup_df = with_rank(
                lookup_df, ["feature"], [order_col], code_col
            ).withColumn(code_col, (F.col(code_col) - 1).cast("int"))
        return CategoryIndexerModel(
            self.columns,
            materialize(
                lookup_df.select("feature", "category", *orderings, "customers")
            ),
        )


@dataclass
class TargetEncoderModel(BaseTransformer):
    """Model fitted by `TargetEncoder`.

    ``codes`` and ``priors`` hold one value per held-out fold, followed by the value fitted on all training rows.
    """

    columns: Sequence[str]
    codes: DataFrame
    priors: Sequence[float | None]
    fold: str | None

    def _transform(self, df: DataFrame) -> DataFrame:
        fold_index = F.lit(len(self.priors) - 1)
        if self.fold in df.columns:
            fold_index = F.coalesce(F.col(self.fold), fold_index)
        encoding = F.coalesce(
            F.get("_entry", fold_index),
            F.get(F.lit(list(self.priors)).cast("array<double>"), fold_index),
        )
        return _replace_from_lookup(df, self.codes, self.columns, "codes", encoding)


@dataclass
class TargetEncoder(BaseEstimator):
    """Replace categories with their mean 0/1 label, shrunk toward the global mean (Micci-Barreca 2001).

    Shrinkage is stronger for categories with fewer rows or higher label variance. Null is treated as its own category,
    and unseen categories get the global mean. If a ``fold`` column is set, rows with a fold are encoded out-of-fold to
    prevent target leakage. Rows without a fold are encoded from all training rows.
    """

    columns: Sequence[str]
    label: str = "target"
    fold: str | None = None
    folds: int = 5

    def _fit(self, df: DataFrame) -> TargetEncoderModel:
        label = F.col(self.label)
        label_subsets = [
            F.when(F.col(self.fold) != fold, label)
            for fold in range(self.folds if self.fold else 0)
        ] + [label]
        priors = list(
            df.agg(*[F.avg(label_subset) for label_subset in label_subsets]).first()
        )

        def compute_smoothed_mean(label_subset: Column, prior: float | None) -> Column:
            category_mean = F.avg(label_subset)
            global_mean = F.lit(prior).cast("double")
            scaled_variance = F.count(label_subset) * global_mean * (1 - global_mean)
            weight = safe_divide(
                scaled_variance, scaled_variance + category_mean * (1 - category_mean)
            )
            return weight * category_mean + (1 - weight) * global_mean

        encodings_df = (
            _melt_categories(
                df, self.columns, keep=[self.label, *([self.fold] if self.fold else [])]
            )
            .groupBy("feature", "category")
            .agg(
                F.array(*map(compute_smoothed_mean, label_subsets, priors)).alias(
                    "codes"
                )
            )
        )
        return TargetEncoderModel(
            self.columns, materialize(encodings_df), priors, self.fold
        )
