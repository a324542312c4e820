"""Join the stored tables into one row per customer and clean the result."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions import geo
from holdfast.functions.columns import prevent_inlining
from holdfast.functions.text import field, fill_blank, ordinal_encode, replace_values
from holdfast.operators.joins import join_lookup
from holdfast.operators.rows import drop_columns, first_per_key, ensure_parallelism
from holdfast.sources.tables import require_columns
from holdfast.telecom.schema import (
    CUSTOMER_TABLES,
    FULL_VIEW_COLUMNS,
    KEY,
    NEW_CUSTOMER_MONTHS,
    NO_YES,
    STORED_TABLES,
    TARGET,
)
from holdfast.telecom.workspace import Workspace

LOCATION, SERVICE, STATUS, POPULATION, INCOME = EVERYTHING = tuple(STORED_TABLES)[1:]

COORDINATE_LIMITS = {"latitude": geo.MAX_LATITUDE, "longitude": geo.MAX_LONGITUDE}

# Labels that replace placeholder values.
NO_OFFER = "Offer wasn't made"
NO_INTERNET = "No internet"
NO_CHURN = "did not churn"

# Columns excluded from analysis: constants, IDs and the source system's own churn status and score.
UNUSED_COLUMNS = (
    "location_id",
    "country",
    "state",
    "service_id",
    "quarter",
    "status_id",
    "customer_status",
    "churn_score",
)
CLEANED_COLUMNS = [name for name in FULL_VIEW_COLUMNS if name not in UNUSED_COLUMNS]


def with_coordinate_text(locations_df: DataFrame) -> DataFrame:
    """Split ``lat_long`` into unparsed ``latitude`` and ``longitude`` string columns."""
    return locations_df.withColumns(
        {name: field("lat_long", ",", i) for i, name in enumerate(COORDINATE_LIMITS, 1)}
    )


def deduplicate_population(population_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest ID for each non-null ZIP code."""
    return first_per_key(population_df.dropna(subset="zip_code"), ["zip_code"], ["id"])


def join_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left-join the given stored tables to ``demographics``.

    Customer keys are unique, so joins on them have no skew and reuse the same partitioning. ZIP codes
    can be heavily skewed, so the tables keyed by ZIP code use lookup joins.
    """
    df = tables["demographics"]
    if LOCATION in tables:
        df = df.join(with_coordinate_text(tables[LOCATION]), KEY, "left")
    if SERVICE in tables:
        df = df.join(tables[SERVICE], KEY, "left")
    if STATUS in tables:
        df = df.join(drop_columns(tables[STATUS], ["quarter"]), KEY, "left")
    if POPULATION in tables:
        population_df = (
            deduplicate_population(tables[POPULATION])
            .drop("id")
            .withColumnRenamed("population", "zip_population")
        )
        df = join_lookup(df, population_df, ["zip_code"], spread_by=[KEY])
    if INCOME in tables:
        df = join_lookup(df, tables[INCOME], ["zip_code"], spread_by=[KEY])
    return df


def outcome() -> Column:
    """Encode ``churn_label`` as 1 for churned, 0 for retained and null for any other value."""
    return ordinal_encode("churn_label", NO_YES)


def has_just_joined() -> Column:
    """Flag customers who joined during the quarter and so have had no chance to churn yet."""
    return F.col("customer_status").eqNullSafe("Joined")


def load_all_customers(workspace: Workspace, *table_names: str) -> DataFrame:
    """Load all customers joined to the named tables. With the status table, labelled customers get a ``target``."""
    tables = workspace.tables("demographics", *table_names)
    df = join_tables(
        tables | {"demographics": ensure_parallelism(tables["demographics"])}
    )
    return (
        df.withColumn(TARGET, F.when(~has_just_joined(), outcome()))
        if STATUS in table_names
        else df
    )


def filter_labelled(customers_df: DataFrame) -> DataFrame:
    return customers_df.filter(F.col(TARGET).isNotNull())


def load_labelled_customers(workspace: Workspace, *tables: str) -> DataFrame:
    """Load customers with a known churn outcome, joined to the status table and the named tables."""
    return load_all_customers(workspace, STATUS, *tables).filter(
        F.col("churn_label").isin(NO_YES) & ~has_just_joined()
    )


def build_full_view(workspace: Workspace) -> DataFrame:
    """Return all 53 raw columns for every customer."""
    return load_all_customers(workspace, *EVERYTHING).select(*FULL_VIEW_COLUMNS)


def build_full_view_for_keys(workspace: Workspace, keys: Sequence[str]) -> DataFrame:
    """Like `build_full_view`, but for a few keys. The filter is pushed down to each customer table before the joins."""
    tables = workspace.tables(*STORED_TABLES)
    filtered_tables = {
        name: tables[name].filter(F.col(KEY).isin(list(keys)))
        for name in CUSTOMER_TABLES
    }
    return join_tables(tables | filtered_tables).select(*FULL_VIEW_COLUMNS)


def with_internet_label(rows: DataFrame) -> DataFrame:
    """Set ``internet_type`` to `NO_INTERNET` for customers without internet service."""
    internet_type = F.when(F.col("interntet_service") == "No", NO_INTERNET).otherwise(
        F.col("internet_type")
    )
    return rows.withColumn("internet_type", internet_type)


def with_plain_labels(rows: DataFrame) -> DataFrame:
    """Replace the placeholders for no offer and no internet service with descriptive labels."""
    return with_internet_label(rows).withColumn(
        "offer", replace_values("offer", {"None": NO_OFFER})
    )


def with_coordinates(rows: DataFrame) -> DataFrame:
    """Parse ``latitude`` and ``longitude``. A partial position is unusable, so both are null if either is invalid."""
    position = F.struct(
        *[
            geo.parse_degrees(name, limit).alias(name)
            for name, limit in COORDINATE_LIMITS.items()
        ]
    )
    is_valid = (
        F.col("_position.latitude").isNotNull()
        & F.col("_position.longitude").isNotNull()
    )
    return (
        rows.withColumn("_position", prevent_inlining(position))
        .withColumns(
            {
                name: F.when(is_valid, F.col("_position")[name])
                for name in COORDINATE_LIMITS
            }
        )
        .drop("_position")
    )


def clean_full_view(view_df: DataFrame) -> DataFrame:
    """Clean the output of `build_full_view` for analysis, drop customers who just joined and add ``target``."""
    require_columns(view_df, [*CLEANED_COLUMNS, "customer_status"], "The customer view")
    return (
        view_df.filter(~has_just_joined())
        .transform(with_plain_labels)
        .transform(with_coordinates)
        .withColumns(
            {
                name: fill_blank(name, NO_CHURN)
                for name in ("churn_category", "churn_reason")
            }
        )
        .select(*CLEANED_COLUMNS, outcome().alias(TARGET))
    )


def tenure_cohort() -> Column:
    """Bucket tenure into ``new`` or ``established``, or null if it is unknown."""
    tenure = F.col("tenure_months")
    return F.when(tenure <= NEW_CUSTOMER_MONTHS, "new").when(
        tenure > NEW_CUSTOMER_MONTHS, "established"
    )
