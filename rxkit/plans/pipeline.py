"""The whole batch job, its restart-safe variant and the incremental refresh.

``run_reports`` is the job as a data team schedules it: read the city and
claim folders, count them, clean both, build both reports and export them as
gzip CSV.  ``publish_reports`` writes both reports as published catalog
tables that a rerun replaces atomically, and ``refresh_city_report`` updates
only the state partitions that new claim rows can change.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxkit.plans.cleaning import clean_cities, clean_claims
from rxkit.plans.quality import check_schema
from rxkit.plans.reports import (
    CITY_REPORT_SQL,
    TOP_PRESCRIBERS_SQL,
    city_report,
    export_csv_report,
    read_csv_report,
    top_prescribers,
    CITY_REPORT_SCHEMA,
    TOP_PRESCRIBERS_SCHEMA,
)
from rxkit.sinks import work_path
from rxkit.sinks.publish import publish_partitioned, refresh_partitions
from rxkit.sources import CLAIM_SCHEMA, detect_format, load_folder, table_path

log = logging.getLogger(__name__)


def run_reports(
    spark: SparkSession,
    cities_dir: str,
    claims_dir: str,
    output_dir: str,
    claims_format: str | None = None,
    max_files: int = 5,
) -> DataFrame:
    """Run the batch job and return one row per dataset with its row count.

    Counting costs one extra aggregate pass per input: the claim pass
    counts raw and kept rows together.  Report counts are taken from the
    written files.  Both export folders must not exist yet.  CSV claims are read with
    the declared schema; claims of any other format must have it, or the load fails.
    """
    cities = load_folder(spark, cities_dir)
    claims_format = claims_format or detect_format(spark, claims_dir)
    claims = load_folder(spark, claims_dir, claims_format, CLAIM_SCHEMA if claims_format == "csv" else None)
    check_schema(CLAIM_SCHEMA, claims.schema)

    city_rows = cities.count()
    claim_counts = claims.agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(F.col("npi").isNotNull() & F.col("drug_name").isNotNull()).alias("kept"),
    ).first()
    log.info("cities: %d rows; claims: %d rows", city_rows, claim_counts["raw"])

    cc = clean_cities(cities)
    cl = clean_claims(claims)
    city_path = export_csv_report(city_report(cc, cl), f"{output_dir.rstrip('/')}/city_report", max_files)
    top_path = export_csv_report(top_prescribers(cl), f"{output_dir.rstrip('/')}/top_prescribers", max_files)
    city_out = read_csv_report(spark, city_path, CITY_REPORT_SCHEMA).count()
    top_out = read_csv_report(spark, top_path, TOP_PRESCRIBERS_SCHEMA).count()
    log.info("wrote city_report (%d rows) and top_prescribers (%d rows)", city_out, top_out)
    rows = [
        ("cities", city_rows),
        ("claims", claim_counts["raw"]),
        ("clean_cities", city_rows),
        ("clean_claims", claim_counts["kept"]),
        ("city_report", city_out),
        ("top_prescribers", top_out),
    ]
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def run_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_reports(
        spark,
        table_path(data_dir, "us_cities"),
        table_path(data_dir, "presc_drug"),
        work_path(spark, "run_reports"),
    )


def publish_reports(
    spark: SparkSession,
    cities: DataFrame,
    claims: DataFrame,
    database: str,
    root: str,
) -> tuple[DataFrame, DataFrame]:
    """Build both reports and publish them as ``database.city_report`` and ``database.top_prescribers``.

    Each is written as a new version and switched in atomically, so rerunning
    after a stop at any point leaves each table holding every report row
    exactly once.  ``cities`` and ``claims`` are the raw inputs.
    """
    cc, cl = clean_cities(cities), clean_claims(claims)
    city = publish_partitioned(
        city_report(cc, cl), f"{database}.city_report", f"{root}/city_report", "state_name", f"{root}/db"
    )
    top = publish_partitioned(
        top_prescribers(cl), f"{database}.top_prescribers", f"{root}/top_prescribers", "presc_state", f"{root}/db"
    )
    return city, top


def affected_city_rows(cities: DataFrame, batch: DataFrame) -> DataFrame:
    """Clean city rows in every state_name partition that the batch's claim states reach."""
    states = batch.select(F.col("presc_state").alias("__s")).where(F.col("__s").isNotNull()).distinct()
    names = cities.join(states, cities.state_id == states.__s, "left_semi").select(
        F.col("state_name").alias("__n")
    ).distinct()
    return cities.join(names, cities.state_name.eqNullSafe(names.__n), "left_semi")


def build_city_report_table(
    spark: SparkSession, cities: DataFrame, claims: DataFrame, name: str, root: str, database_location: str | None = None
) -> DataFrame:
    """Publish the city report of raw ``cities`` and ``claims`` as ``name``, partitioned by state_name."""
    report = city_report(clean_cities(cities), clean_claims(claims))
    return publish_partitioned(report, name, root, "state_name", database_location)


def refresh_city_report(
    spark: SparkSession, cities: DataFrame, all_claims: DataFrame, batch: DataFrame, name: str, root: str
) -> DataFrame:
    """Refresh the published city report after the raw claim rows ``batch`` arrived.

    ``all_claims`` holds the earlier rows plus the batch.  Only state_name
    partitions whose cities share a state code with a batch row are rebuilt,
    from all claim rows of those states; every other partition keeps its
    stored files.  The result equals a full rebuild.
    """
    cc = clean_cities(cities)
    touched = affected_city_rows(cc, clean_claims(batch))
    codes = touched.select(F.col("state_id").alias("__c")).distinct()
    cl = clean_claims(all_claims)
    relevant = cl.join(codes, cl.presc_state == codes.__c, "left_semi")
    return refresh_partitions(city_report(touched, relevant), name, root, "state_name")


# Reference SQL (DuckDB) for the published tables: the reports, partition column last.
RERUN_REPORTS_AFTER_STOP_SQL = f"SELECT * EXCLUDE (state_name), state_name FROM ({CITY_REPORT_SQL})"
REFRESH_CITY_REPORT_INCREMENTAL_SQL = RERUN_REPORTS_AFTER_STOP_SQL
PUBLISHED_TOP_PRESCRIBERS_SQL = f"SELECT * EXCLUDE (presc_state), presc_state FROM ({TOP_PRESCRIBERS_SQL})"

RUN_REPORTS_SQL = f"""
SELECT 'cities' AS dataset, count(*) AS rows FROM us_cities
UNION ALL SELECT 'claims', count(*) FROM presc_drug
UNION ALL SELECT 'clean_cities', count(*) FROM us_cities
UNION ALL SELECT 'clean_claims', count(*) FROM presc_drug WHERE npi IS NOT NULL AND drug_name IS NOT NULL
UNION ALL SELECT 'city_report', count(*) FROM ({CITY_REPORT_SQL})
UNION ALL SELECT 'top_prescribers', count(*) FROM ({TOP_PRESCRIBERS_SQL})
"""
