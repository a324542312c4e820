"""Table schemas and column groups for the telecom data model.

The misspellings ``interntet_service``, ``reffered_friend`` and ``n_refferals`` come from the source system.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VarcharType,
)

KEY = "customer_id"
TARGET = "target"

_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_STRING = StringType()
_INSTANT = TimestampType()
_ID = VarcharType(50)
_ZIP = VarcharType(5)
_FLAG = VarcharType(10)
_NAME = VarcharType(100)
_MONEY = DecimalType(10, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Schemas of the stored tables. The first column of each is its primary key.
STORED_TABLES = {
    "demographics": _build_schema(
        customer_id=_ID,
        gender=VarcharType(10),
        age=_INT,
        senior=_FLAG,
        married=_FLAG,
        dependents=_FLAG,
        number_of_dependents=_INT,
    ),
    "customer_location": _build_schema(
        customer_id=_ID,
        location_id=_ID,
        country=_NAME,
        state=_NAME,
        city=_NAME,
        zip_code=_ZIP,
        lat_long=VarcharType(100),
    ),
    "churn_service": _build_schema(
        customer_id=_ID,
        service_id=_ID,
        quarter=VarcharType(5),
        reffered_friend=_FLAG,
        n_refferals=_INT,
        tenure_months=_INT,
        offer=_NAME,
        phone_service=_FLAG,
        multiple_lines=_FLAG,
        interntet_service=_FLAG,
        internet_type=VarcharType(50),
        avg_monthly_gb_download=_INT,
        online_security=_FLAG,
        online_backup=_FLAG,
        device_prot_plan=_FLAG,
        premium_support=_FLAG,
        streaming_tv=_FLAG,
        streaming_movies=_FLAG,
        streaming_music=_FLAG,
        unlimited_data=_FLAG,
        contract=_NAME,
        paperless_billing=_FLAG,
        payment_method=_NAME,
        monthly_charge=_MONEY,
        total_charges=_MONEY,
        total_refunds=_MONEY,
        total_extra_data_charges=_MONEY,
        total_long_dist_charges=_MONEY,
        total_revenue=_MONEY,
    ),
    "churn_status": _build_schema(
        customer_id=_ID,
        status_id=_ID,
        quarter=VarcharType(5),
        satisfaction_score=_INT,
        customer_status=VarcharType(50),
        churn_label=_FLAG,
        churn_score=_INT,
        cltv=_INT,
        churn_category=_NAME,
        churn_reason=VarcharType(200),
    ),
    "population": _build_schema(id=_BIGINT, zip_code=_ZIP, population=_INT),
    "income": _build_schema(zip_code=_ZIP, median_income=_MONEY, mean_income=_MONEY),
}
CUSTOMER_TABLES = [
    name for name, schema in STORED_TABLES.items() if schema.names[0] == KEY
]


def non_key_columns(table_name: str, without: tuple[str, ...] = ()) -> list[str]:
    """Return a stored table's column names, excluding its primary key and any listed in ``without``."""
    return [name for name in STORED_TABLES[table_name].names[1:] if name not in without]


def _numeric_column_names(table_name: str) -> list[str]:
    return [
        field.name
        for field in STORED_TABLES[table_name]
        if isinstance(field.dataType, NumericType)
    ]


FULL_VIEW_COLUMNS = [
    KEY,
    *non_key_columns("demographics"),
    *non_key_columns("customer_location", without=("lat_long",)),
    "latitude",
    "longitude",
    "zip_population",
    *non_key_columns("income"),
    *non_key_columns("churn_service"),
    *non_key_columns("churn_status", without=("quarter",)),
]

# Schemas of the raw input files and of the logs from earlier tuning, training and scoring runs.
OTHER_TABLES = {
    "census_sheet": _build_schema(
        sheet_id=_BIGINT, row_no=_INT, cells=ArrayType(_STRING)
    ),
    "import_lines": _build_schema(
        file_id=_BIGINT,
        line_no=_INT,
        target_table=_STRING,
        sent_at=_INSTANT,
        line=_STRING,
    ),
    "scoring_rows": _build_schema(
        request_id=_BIGINT,
        line_no=_INT,
        sent_at=_INSTANT,
        **dict.fromkeys(FULL_VIEW_COLUMNS, _STRING)
    ),
    "model_scores": _build_schema(
        customer_id=_STRING,
        model_name=_STRING,
        split=_STRING,
        probability=_DOUBLE,
        scored_at=_INSTANT,
    ),
    "tuning_trials": _build_schema(
        trial_id=_BIGINT,
        study_name=_STRING,
        state=_STRING,
        score=_DOUBLE,
        params=ArrayType(_build_schema(name=_STRING, value=_DOUBLE)),
        started_at=_INSTANT,
        finished_at=_INSTANT,
    ),
    "training_history": _build_schema(
        trial_id=_BIGINT,
        epoch=_INT,
        loss=_DOUBLE,
        val_loss=_DOUBLE,
        auc=_DOUBLE,
        val_auc=_DOUBLE,
    ),
}
TABLES = STORED_TABLES | OTHER_TABLES

# The values of the categorical columns, in encoding order.
NO_YES = ["No", "Yes"]
CONTRACTS = ["Month-to-Month", "One Year", "Two Year"]
INTERNET_TYPES = ["None", "DSL", "Cable", "Fiber Optic"]
PAYMENT_METHODS = ["Bank Withdrawal", "Credit Card", "Mailed Check"]
CHURN_CATEGORIES = ["Competitor", "Dissatisfaction", "Attitude", "Price", "Other"]

# The protection and support add-ons, and the Yes/No flag columns.
ADD_ONS = ["online_security", "online_backup", "device_prot_plan", "premium_support"]
FLAGS = [
    c.name
    for table in ("demographics", "churn_service")
    for c in STORED_TABLES[table]
    if c.dataType is _FLAG
]

PLAN_CATEGORIES = ["offer", "internet_type", "contract", "payment_method"]
SERVICE_MEASURES = _numeric_column_names("churn_service")
MEASURES = [
    *_numeric_column_names("demographics"),
    *SERVICE_MEASURES,
    "satisfaction_score",
    "cltv",
]
# Customer and plan attributes that are available before the churn outcome is known.
CANDIDATE_FEATURES = [
    *non_key_columns("demographics"),
    *non_key_columns("churn_service", without=("service_id", "quarter")),
    "cltv",
]

NEW_CUSTOMER_MONTHS = 6
BUNDLE_ADD_ONS = 3

BOOSTED_STUDY = "boosted_main"
NEURAL_STUDY = "neural_main"
