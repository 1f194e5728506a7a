"""Odd claim folders and open sessions."""

import csv
import datetime as dt
import glob

import pytest

from rxkit.operators import frames
from rxkit.plans.approx import sample_claims_by_state
from rxkit.plans.pipeline import run_reports
from rxkit.sinks import work_path
from rxkit.sources import load_table
from rxkit.sources.files import CLAIM_SCHEMA, FolderFormatError, load_folder, scan_csv
from rxkit.streaming import fills
from rxkit.streaming.files import start_claim_file_ingest


def test_doubled_quotes_and_upper_case_endings_are_read(spark, tmp_path):
    header = ",".join(CLAIM_SCHEMA.names)
    name = CLAIM_SCHEMA.names.index("nppes_provider_last_org_name")

    def row(text):
        return ",".join(text if i == name else "" for i in range(len(CLAIM_SCHEMA)))

    (tmp_path / "a.csv").write_text(f"{header}\n{row('\"A \"\"B\"\" C, INC\"')}\n")
    (tmp_path / "B.CSV").write_text(f"{header}\n{row('PLAIN')}\n")
    rows = load_folder(spark, str(tmp_path), schema=CLAIM_SCHEMA).collect()
    assert {r[name] for r in rows} == {'A "B" C, INC', "PLAIN"}


def test_a_folder_without_csv_files_fails_with_a_schema_too(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("nothing")
    with pytest.raises(FolderFormatError):
        load_folder(spark, str(tmp_path), fmt="csv", schema=CLAIM_SCHEMA)


@pytest.fixture(scope="module")
def claim_lines(spark, sf001):
    """The header and some rows of a claim file, split into fields."""
    folder = work_path(spark, "claims")
    load_table(spark, sf001, "presc_drug").limit(50).coalesce(1).write.option("header", True).csv(folder)
    (file,) = glob.glob(f"{folder}/*.csv")
    with open(file, newline="") as lines:
        return list(csv.reader(lines))


def changed_headers(header):
    city, state = header.index("nppes_provider_city"), header.index("nppes_provider_state")
    swapped = list(header)
    swapped[city], swapped[state] = swapped[state], swapped[city]
    return {"swapped": swapped, "renamed": ["prescriber" if c == "npi" else c for c in header], "missing": header[:-1]}


@pytest.mark.parametrize("change", ["none", "swapped", "renamed", "missing"])
def test_claims_with_another_header_fail_every_load(spark, sf001, claim_lines, tmp_path, change):
    header, *rows = claim_lines
    header = changed_headers(header).get(change, header)
    with open(tmp_path / "claims.csv", "w", newline="") as out:
        csv.writer(out).writerows([header, *(row[: len(header)] for row in rows)])
    loads = [
        lambda: run_reports(spark, f"{sf001}/us_cities.parquet", str(tmp_path), work_path(spark, "reports")).collect(),
        lambda: scan_csv(spark, str(tmp_path), CLAIM_SCHEMA).collect(),
        lambda: start_claim_file_ingest(spark, str(tmp_path), work_path(spark, "t"), work_path(spark, "c")).awaitTermination(),
    ]
    for load in loads:
        if change == "none":
            load()
        else:
            with pytest.raises(Exception, match="(?i)header|reading file"):
                load()


def test_sessions_from_before_the_watermark_keep_all_their_fills(spark):
    start = dt.datetime(2023, 3, 1)
    rows = [(i, "O", 7, "A", start + dt.timedelta(hours=20 * i), start, 1.0) for i in range(30)]
    table = spark.createDataFrame(
        rows, "fill_id long, record_type string, npi long, drug_name string, fill_ts timestamp, received_at timestamp, drug_cost double"
    )
    end = rows[-1][4].isoformat()
    open_ones = fills.flush_open_windows(table, fills.prescriber_fill_sessions, "session_end", end)
    assert [r.fills for r in open_ones.collect()] == [30]
    again = fills.flush_open_windows(
        table, fills.prescriber_fill_sessions, "session_end", None, open_ones, ["npi", "session_start"]
    )
    assert again.count() == 0


def test_a_sample_depends_on_rows_and_seed_only(spark):
    rows = spark.range(5000).selectExpr("id AS presc_id", "'CA' AS presc_state", "'A' AS drug_name", "id AS tx_cnt")
    one = sample_claims_by_state(rows.coalesce(1), 0.1).collect()
    assert sorted(one) == sorted(sample_claims_by_state(rows.repartition(7), 0.1).collect())
    assert 350 < len(one) < 650


def test_column_steps_change_columns_only(spark):
    table = spark.createDataFrame([(1, "x", 2)], "a int, b string, c int")
    assert frames.select_columns(table, ["c", "a"]).collect() == [(2, 1)]
    assert frames.rename_columns(table, {"b": "name"}).columns == ["a", "name", "c"]
    assert frames.add_constant(table, "country", "USA").first()["country"] == "USA"
