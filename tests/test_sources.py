"""Tests for file sources, versioned outputs and ingestion job outputs."""

from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.errors import ConstraintError, SchemaError
from holdfast.plans import ingest, quality, views
from holdfast.plans.evaluation import risk_tiers
from holdfast.sources import census, csv_files, database, storage, versions
from holdfast.telecom.customers import join_tables
from holdfast.telecom.schema import CUSTOMER_TABLES, STORED_TABLES, TABLES
from holdfast.telecom.workspace import BUCKETED_SETTING, Workspace
from tests.comparing import assert_same_table
from tests.datasets import EDGE_CASE_STRINGS


def create_overlay_dataset(source: str, target: Path, **overrides: str) -> str:
    """Symlink the tables of ``source`` into ``target``, using the paths in ``overrides`` where given."""
    for name in TABLES:
        (target / f"{name}.parquet").symlink_to(
            overrides.get(name, f"{source}/{name}.parquet").removeprefix("file:")
        )
    return str(target)


def test_interrupted_publish_keeps_previous_version(spark, tmp_path):
    with versions.publish(spark, str(tmp_path)) as first:
        storage.write_bytes(spark, f"{first}/content", b"whole")
    with pytest.raises(KeyboardInterrupt), versions.publish(
        spark, str(tmp_path)
    ) as second:
        storage.write_bytes(spark, f"{second}/content", b"half")
        raise KeyboardInterrupt
    assert (
        storage.read_bytes(
            spark, f"{versions.find_latest(spark, str(tmp_path))}/content"
        )
        == b"whole"
    )
    with versions.publish(spark, str(tmp_path)) as third:
        pass
    assert versions.find_latest(spark, str(tmp_path)).endswith(third)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_dir(cluster_session)


def test_upstream_output_is_reused_until_input_changes(spark, tmp_path):
    runs = []

    def upstream(session, data_dir):
        runs.append(data_dir)
        Workspace(session, data_dir).publish(
            "upstream", ["income"], rows=session.range(1)
        )

    workspace = Workspace(spark, str(tmp_path))
    spark.range(1).write.parquet(workspace.path("income"))
    assert workspace.reuse(upstream, ["income"]) == workspace.reuse(
        upstream, ["income"]
    )
    spark.range(1).write.mode("append").parquet(workspace.path("income"))
    workspace.reuse(upstream, ["income"])
    assert len(runs) == 2


def test_csv_round_trip_is_lossless(table, tmp_path):
    values = [
        *EDGE_CASE_STRINGS,
        "\r",
        "\n",
        "\t",
        '\\"',
        '"',
        "\ufeffmark",
        "nul\x00l",
        "null",
        "\\N",
        "x" * 100_000,
    ]
    df = table(
        "a string, b string, c decimal(10,2)",
        [(a, b, Decimal("-0.10")) for a in values for b in values] + [(None,) * 3],
    )
    assert_same_table(
        csv_files.write_csv(df, f"{tmp_path}/rows").toArrow(), df.toArrow()
    )


def test_csv_schema_inference_is_opt_in(spark, tmp_path):
    (tmp_path / "a.csv").write_text("zip,offer,charge\r\n01234,None,1.5\r\n")
    assert tuple(csv_files.read_csv(spark, str(tmp_path)).first()) == (
        "01234",
        "None",
        "1.5",
    )
    assert tuple(csv_files.read_csv(spark, str(tmp_path), infer=True).first()) == (
        1234,
        "None",
        1.5,
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_files.read_csv(
            spark,
            str(tmp_path),
            StructType.fromDDL("zip string, offer int, charge double"),
        ).collect()
    with pytest.raises(FileNotFoundError):
        csv_files.read_csv(spark, f"{tmp_path}/absent")


def test_records_are_numbered_per_file(spark, tmp_path):
    for size in range(1, 13):
        (tmp_path / f"{size}.csv").write_text(
            "n,note\n" + "".join(f'{i + 1},"two\nlines"\n' for i in range(size))
        )
    rows = csv_files.read_by_header(spark, [str(tmp_path)], ["n"]).collect()
    assert len({(row.source_file, row.line_no) for row in rows}) == 78
    assert all(int(row.n) == row.line_no for row in rows)


def test_read_by_header_resolves_columns_per_file_and_flags_malformed_records(
    spark, tmp_path
):
    # Synthetic files with deliberately malformed records.
    (tmp_path / "1 [plain].csv").write_text('a,b,c\n1,2,3\n4,5\n6,7,8,9\n,"",\n')
    (tmp_path / "2.csv").write_text('\ufeffextra,"b"\r\nx,y\r\n')
    (tmp_path / "3.csv").write_text("")
    df = csv_files.read_by_header(spark, [str(tmp_path)], ["a", "b"]).orderBy(
        "source_file", "line_no"
    )
    assert list(
        map(tuple, df.select("line_no", "a", "b", "absent", "misshapen").collect())
    ) == [
        (1, "1", "2", [], None),
        (2, "4", "5", [], "4,5"),
        (3, "6", "7", [], "6,7,8,9"),
        (4, None, "", [], None),
        (1, None, "y", ["a"], None),
    ]


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "500")
    (tmp_path / "numbers.txt").write_text(
        "".join(f"{number}\n" for number in range(1_000))
    )
    lines = csv_files.read_lines(spark, [str(tmp_path)]).collect()
    assert sorted((row.line_no, row.line) for row in lines) == [
        (number, str(number)) for number in range(1_000)
    ]


def test_load_deliveries_ingests_csv_files_and_census_sheets(spark, tmp_path):
    header = ",".join(STORED_TABLES["demographics"].names)
    # Synthetic input files with deliberately invalid lines.
    files = {
        "demographics/10.csv": f"{header}\nA,Male,1,,,,\nC, x ,3,,,,\n",
        "demographics/9.csv": f'{header}\nB,"open,2,,,,\nA,Female,old,,,,\nA,Female,2,,,,\n\n,Male,4,,,,\n',
        "demographics/11.csv": "customer_id,age\nD,5\n",
        "income/1.csv": "zip_code,median_income,mean_income\n01234,1.005,2\n",
        "population/1.csv": "id,zip_code,population\n1,,5\n",
        "census/2.csv": 'Label,ZONE5 01234,ZONE5 55555\n"two\nlines"\n'
        + "\n" * 12
        + 'Median,-,7\nMean,"3,000",8\n',
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(content)
    data_dir = ingest.load_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    tables = Workspace(spark, data_dir).tables(*STORED_TABLES)
    customers = sorted(row[:4] for row in tables["demographics"].collect())
    assert customers == [("A", "Female", 2, None), ("C", " x ", 3, None)]
    assert sorted(map(tuple, tables["income"].collect())) == [
        ("01234", Decimal("1.01"), 3000),
        ("55555", 7, 8),
    ]
    quarantine = spark.read.parquet(f"{data_dir}/quarantine").collect()
    assert sorted(
        (Path(row.file).stem, row.line_no, row.verdict) for row in quarantine
    ) == [
        ("10", 1, "duplicate_key"),
        ("11", 0, "header"),
        ("11", 1, "header"),
        ("9", 1, "shape"),
        ("9", 2, "type"),
        ("9", 4, "shape"),
        ("9", 5, "null_key"),
    ]
    assert spark.read.parquet(f"{data_dir}/violations").collect() == [
        ("population", "not_null", "1", None)
    ]


def test_load_deliveries_rejects_missing_dir_and_accepts_census_only_input(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="No input"):
        ingest.load_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    (tmp_path / "in/census").mkdir(parents=True)
    (tmp_path / "in/census/income.csv").write_text(
        "Label,ZONE5 01234\n" + "x,0\n" * 13 + "Median,7\nMean,8\n"
    )
    workspace = Workspace(
        spark, ingest.load_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    )
    assert (
        workspace.table("income").collect(),
        workspace.table("demographics").count(),
    ) == ([("01234", 7, 8)], 0)


def test_census_csv_is_transposed_by_zip_code(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text(
        'Label,ZONE5 01234,,ZONE5 99999\nTotal,5,6,7\nMedian,"52,100",1,"250,000+"\n'
    )
    transposed_df = census.transpose_by_zip(
        census.read_sheets(spark, [f"{tmp_path}/sheet.csv"]), {"median": 1}
    )
    assert dict(transposed_df.collect()) == {"01234": Decimal(52100), "99999": None}


def test_connection_options_come_from_spark_conf_or_environment(
    spark, configure, monkeypatch
):
    monkeypatch.delenv("DB_HOST", raising=False)
    with pytest.raises(RuntimeError, match="DB_HOST"):
        database.connection_options(spark)
    # Dummy credentials for this test.
    env_vars = {
        "HOST": "db.invalid",
        "PORT": "5432",
        "NAME": "crm",
        "USER": "reader",
        "PASSWORD": "none",
    }
    for name, value in env_vars.items():
        monkeypatch.setenv(f"DB_{name}", value)
    assert (
        database.connection_options(spark)["url"]
        == "jdbc:postgresql://db.invalid:5432/crm"
    )
    configure("spark.holdfast.jdbc.url", "jdbc:other")
    assert database.connection_options(spark) == {"url": "jdbc:other"}


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda df: df.drop("age"), "lacks the columns: age"),
        (lambda df: df.withColumn("age", F.lit("x")), "age is string"),
    ],
)
def test_schema_mismatch_fails_before_writing_output(
    spark, tiny_dir, tmp_path, configure, change, message
):
    configure("spark.holdfast.output.dir", f"{tmp_path}/output")
    change(Workspace(spark, tiny_dir).table("demographics")).write.parquet(
        f"{tmp_path}/changed"
    )
    with pytest.raises(SchemaError, match=message):
        views.structure_customers(
            spark,
            create_overlay_dataset(
                tiny_dir, tmp_path, demographics=f"{tmp_path}/changed"
            ),
        )
    assert not (tmp_path / "output").exists()


def test_bucketed_customer_tables_join_without_shuffle(
    spark, tiny_dir, as_if_large, configure
):
    def run_join() -> tuple[pa.Table, str]:
        df = join_tables(Workspace(spark, tiny_dir).tables(*CUSTOMER_TABLES))
        return df.toArrow(), df._jdf.queryExecution().executedPlan().toString()

    configure(BUCKETED_SETTING, "default")
    unbucketed, unbucketed_plan = run_join()
    Workspace(spark, tiny_dir).bucket(8)
    bucketed, bucketed_plan = run_join()
    assert "Exchange" in unbucketed_plan
    assert "Exchange" not in bucketed_plan
    assert_same_table(bucketed, unbucketed)


def test_views_are_queryable_with_sql(spark, tiny_dir):
    customer_count = Workspace(spark, tiny_dir).table("demographics").count()
    for job, name in [
        (views.master_view, "master"),
        (views.geo_view, "geo"),
        (views.full_view_export, "full"),
    ]:
        columns = job(spark, tiny_dir).columns
        view_df = spark.sql(f"SELECT * FROM customer_{name}")
        assert (view_df.columns, view_df.count()) == (columns, customer_count)


def test_every_input_line_is_loaded_or_quarantined(spark, awkward_dir, published):
    verdicts = ingest.typed_ingest(spark, awkward_dir).toPandas()
    loaded = verdicts[verdicts["verdict"] == "loaded"]
    for name in STORED_TABLES:
        written_df = spark.read.parquet(published("typed_ingest", name))
        assert written_df.dtypes == Workspace(spark, awkward_dir).table(name).dtypes
        assert written_df.count() == (loaded["target_table"] == name).sum()
    assert spark.read.parquet(published("typed_ingest", "quarantine")).count() == len(
        verdicts
    ) - len(loaded)
    income = {
        row[0]: row[1:]
        for row in spark.read.parquet(published("typed_ingest", "income")).collect()
    }
    assert (income["00001"], income["00002"]) == (
        (Decimal("1.01"), Decimal("-1.01")),
        (7, None),
    )


def test_migration_satisfies_constraints_and_preserves_row_count(
    spark, awkward_dir, published, tmp_path
):
    with pytest.raises(ConstraintError):
        quality.constraint_check(spark, awkward_dir, strict=True)
    ingest.schema_migration(spark, awkward_dir)
    paths = {
        name: published("schema_migration", name)
        for name in [*STORED_TABLES, "quarantine"]
    }
    source_count = sum(
        df.count()
        for df in Workspace(spark, awkward_dir).tables(*STORED_TABLES).values()
    )
    assert (
        sum(spark.read.parquet(path).count() for path in paths.values()) == source_count
    )

    population_df = spark.read.parquet(paths["population"])
    assert population_df.columns == ["zip_code", "population"]
    population_df.withColumn("id", F.monotonically_increasing_id()).write.parquet(
        f"{tmp_path}/with_id"
    )
    quality.constraint_check(
        spark,
        create_overlay_dataset(
            awkward_dir, tmp_path, **paths | {"population": f"{tmp_path}/with_id"}
        ),
        strict=True,
    )


def test_migration_does_not_shuffle_full_customer_rows(
    spark, awkward_dir, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    written = {}
    monkeypatch.setattr(
        Workspace, "publish", lambda _, job, **outputs: written.update(outputs)
    )
    ingest.schema_migration(spark, awkward_dir)
    for name in ("customer_location", "churn_service", "churn_status"):
        assert (
            "hashpartitioning"
            not in written[name]._jdf.queryExecution().executedPlan().toString()
        )


def test_strict_key_check_raises_on_duplicate_keys(spark, awkward_dir):
    with pytest.raises(ConstraintError, match="primary keys"):
        quality.import_key_check(spark, awkward_dir, strict=True)


@pytest.mark.parametrize(
    ("job", "name"),
    [(ingest.income_refresh, "income"), (ingest.service_upsert, "churn_service")],
)
def test_upsert_is_idempotent(spark, awkward_dir, published, tmp_path, job, name):
    expected = job(spark, awkward_dir).drop("change_kind").toArrow()
    rerun_df = job(
        spark,
        create_overlay_dataset(
            awkward_dir, tmp_path, **{name: published(job.__name__, name)}
        ),
    )
    assert_same_table(rerun_df.drop("change_kind").toArrow(), expected)
    assert rerun_df.filter("change_kind IN ('inserted', 'updated')").isEmpty()


def test_published_work_lists_match_risk_tiers(spark, awkward_dir, published):
    tiers_df = risk_tiers(spark, awkward_dir)
    for tier in ("offer", "review"):
        written_df = spark.read.parquet(published("risk_tiers", f"{tier}_list"))
        assert_same_table(
            written_df.toArrow(), tiers_df.filter(F.col("tier") == tier).toArrow()
        )
