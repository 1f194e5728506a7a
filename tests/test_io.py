"""Folder readers, file exports, catalog tables, atomic publishing and JDBC errors.

All rows and credentials here are made up for the test.
"""

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from rxkit.plans.cleaning import clean_cities, clean_claims
from rxkit.plans.pipeline import build_city_report_table, refresh_city_report, run_reports
from rxkit.plans.quality import SchemaMismatch
from rxkit.plans.reports import city_report
from rxkit.sinks import work_path, write_files
from rxkit.sinks.catalog import JdbcWriteError, save_partitioned_table, write_jdbc
from rxkit.sinks.publish import publish_partitioned, refresh_partitions
from rxkit.sources import CLAIM_SCHEMA, FolderFormatError, load_folder, load_table

from table_checks import assert_same_rows


def test_load_folder_reads_every_file_and_checks_formats(spark, sf001):
    cities = load_table(spark, sf001, "us_cities")
    folder = work_path(spark, "cities")
    cities.repartition(3).write.parquet(folder)
    assert_same_rows(load_folder(spark, folder).collect(), cities.collect())
    cities.limit(2).select("city").write.mode("append").csv(folder)
    with pytest.raises(FolderFormatError):
        load_folder(spark, folder)
    assert load_folder(spark, folder, fmt="parquet").count() == cities.count()


def test_load_folder_without_data_files_fails(spark):
    folder = work_path(spark, "empty")
    spark.createDataFrame([("x",)], "a string").write.json(folder)
    with pytest.raises(FolderFormatError):
        load_folder(spark, folder, fmt="csv")
    with pytest.raises(FolderFormatError):
        load_folder(spark, work_path(spark, "nothing_here"), fmt="parquet")


def test_plain_and_gzip_csv_with_declared_schema(spark, sf001):
    raw = load_table(spark, sf001, "presc_drug")
    folder = work_path(spark, "csv")
    keep = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    raw.where("npi % 2 = 0").write.options(**keep).csv(folder)
    raw.where("npi % 2 = 1 OR npi IS NULL").write.mode("append").options(**keep).option("compression", "gzip").csv(folder)
    back = load_folder(spark, folder, fmt="csv", schema=CLAIM_SCHEMA)
    assert back.count() == raw.count()
    assert back.schema == CLAIM_SCHEMA
    nan_rows = back.where(F.isnan("total_drug_cost")).count()
    assert nan_rows == raw.where(F.isnan("total_drug_cost")).count()


def test_write_files_caps_files_and_refuses_existing_folder(spark):
    df = spark.range(1000).repartition(20)
    path = work_path(spark, "capped")
    write_files(df, path, fmt="csv", max_files=5)
    assert 1 <= len(glob.glob(os.path.join(path, "part-*.csv.gz"))) <= 5
    with pytest.raises(Exception):
        write_files(df, path, fmt="csv")
    orc = work_path(spark, "capped_orc")
    write_files(df, orc, fmt="orc", max_files=2)
    assert len(glob.glob(os.path.join(orc, "part-*.orc"))) <= 2
    assert spark.read.orc(orc).count() == 1000


def test_partitioned_table_appends_and_keeps_current_database(spark):
    db = f"t_{uuid.uuid4().hex[:8]}"
    before = spark.catalog.currentDatabase()
    df = spark.createDataFrame([("a", 1), (None, 2)], "s string, v int")
    table = f"{db}.things"
    save_partitioned_table(df, table, ["s"], database_location=work_path(spark, db))
    save_partitioned_table(df, table, ["s"])
    assert spark.catalog.currentDatabase() == before
    assert spark.table(table).columns == ["v", "s"]
    assert spark.table(table).count() == 4


def test_refresh_equals_full_rebuild_and_keeps_untouched_versions(spark, sf001):
    cities = load_table(spark, sf001, "us_cities")
    raw = load_table(spark, sf001, "presc_drug")
    states = [r[0] for r in raw.select("nppes_provider_state").distinct().where("nppes_provider_state is not null").orderBy(
        "nppes_provider_state").limit(3).collect()]
    batch = raw.where(F.col("nppes_provider_state").isin(states))
    first = raw.where(~F.col("nppes_provider_state").isin(states) | F.col("nppes_provider_state").isNull())
    db = f"r_{uuid.uuid4().hex[:8]}"
    root = work_path(spark, db)
    spark.sql(f"CREATE DATABASE {db} LOCATION '{root}/db'")
    name = f"{db}.city_report"
    build_city_report_table(spark, cities, first, name, f"{root}/report")
    touched = [r[0] for r in clean_cities(cities).where(F.col("state_id").isin(states)).select("state_name").distinct().collect()]

    def untouched_files():
        rows = spark.table(name).where(~F.col("state_name").isin(touched)).select(F.input_file_name()).distinct()
        return {r[0] for r in rows.collect()}

    before = untouched_files()
    refreshed = refresh_city_report(spark, cities, raw, batch, name, f"{root}/report")
    assert before and untouched_files() == before
    full = city_report(clean_cities(cities), clean_claims(raw)).select(
        "city", "county_name", "population", "zipcounts", "presc_counts", "state_name"
    )
    assert_same_rows(refreshed.collect(), full.collect())
    assert refreshed.columns[-1] == "state_name"


def test_versions_without_a_shown_partition_leave_the_view(spark):
    db = f"v_{uuid.uuid4().hex[:8]}"
    root = work_path(spark, db)

    def rows(*pairs):
        return spark.createDataFrame(list(pairs), "v int, s string")

    publish_partitioned(rows((1, "a"), (1, "b")), f"{db}.t", f"{root}/t", "s", f"{root}/db")
    refresh_partitions(rows((2, "a")), f"{db}.t", f"{root}/t", "s")
    now = refresh_partitions(rows((3, "a"), (3, None)), f"{db}.t", f"{root}/t", "s")
    assert {tuple(r) for r in now.collect()} == {(1, "b"), (3, "a"), (3, None)}
    assert spark.sql(f"SHOW CREATE TABLE {db}.t").first()[0].count("SELECT") == 2


def test_claims_with_another_schema_fail_the_load(spark, sf001):
    root = work_path(spark, "other_schema")
    load_table(spark, sf001, "presc_drug").drop("bene_count").write.parquet(f"{root}/claims")
    with pytest.raises(SchemaMismatch, match="bene_count missing"):
        run_reports(spark, f"{sf001}/us_cities.parquet", f"{root}/claims", f"{root}/out")


def test_jdbc_failure_hides_credentials(spark):
    df = spark.createDataFrame([(1,)], "a int")
    secret = "s3cr3t-made-up"
    with pytest.raises(JdbcWriteError) as err:
        write_jdbc(df, f"jdbc:nosuchdriver://host/db?password={secret}", "t", properties={"user": "u", "password": secret})
    assert secret not in str(err.value)


def test_quarantine_splits_every_row_once(spark, odd_dir):
    from rxkit.plans.quality import quarantine_bad_claims

    raw = load_table(spark, odd_dir, "presc_drug")
    root = work_path(spark, "quarantine")
    bad = quarantine_bad_claims(raw, f"{root}/good", f"{root}/bad")
    good = spark.read.parquet(f"{root}/good")
    assert good.count() + bad.count() == raw.count()
    assert good.columns == raw.columns
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {
        "missing_npi", "missing_drug", "bad_experience", "bad_cost"
    }
