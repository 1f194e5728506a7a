"""File readers.

``load_folder`` reads every data file of a folder with one reader, chosen by
file ending when the caller names no format.  The listing is done by Spark
itself (a ``binaryFile`` scan that only reads paths, never contents), so it works
on any Hadoop-compatible file system, and the read itself is one distributed
scan over all matching files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Declared schema of the raw prescriber-by-drug claim files, in file order.
CLAIM_SCHEMA = StructType(
    [
        StructField("npi", LongType()),
        StructField("nppes_provider_last_org_name", StringType()),
        StructField("nppes_provider_first_name", StringType()),
        StructField("nppes_provider_city", StringType()),
        StructField("nppes_provider_state", StringType()),
        StructField("specialty_description", StringType()),
        StructField("description_flag", StringType()),
        StructField("drug_name", StringType()),
        StructField("generic_name", StringType()),
        StructField("bene_count", LongType()),
        StructField("total_claim_count", LongType()),
        StructField("total_30_day_fill_count", DoubleType()),
        StructField("total_day_supply", LongType()),
        StructField("total_drug_cost", DoubleType()),
        StructField("bene_count_ge65", LongType()),
        StructField("bene_count_ge65_suppress_flag", StringType()),
        StructField("total_claim_count_ge65", LongType()),
        StructField("total_drug_cost_ge65", DoubleType()),
        StructField("years_of_exp", StringType()),
    ]
)

# CSV files may be plain or gzip-compressed; a plain "*.csv" glob would skip
# the compressed ones.
# Endings count in any case.
CSV_GLOB = "*.{[cC][sS][vV],[cC][sS][vV].[gG][zZ]}"

_GLOBS = {
    "parquet": "*.[pP][aA][rR][qQ][uU][eE][tT]",
    "csv": CSV_GLOB,
    "orc": "*.[oO][rR][cC]",
    "json": "*.{[jJ][sS][oO][nN],[jJ][sS][oO][nN].[gG][zZ]}",
}

_SUFFIX_FORMATS = {
    ".parquet": "parquet",
    ".csv": "csv",
    ".csv.gz": "csv",
    ".orc": "orc",
    ".json": "json",
    ".json.gz": "json",
}


class FolderFormatError(ValueError):
    """A folder has no readable file, or mixes formats without a named one."""


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    infer_schema: bool = False,
) -> DataFrame:
    """Read CSV with a header.  A declared schema skips the inference pass; a header that differs from it is an error."""
    reader = spark.read.option("header", header).option("escape", '"').option("pathGlobFilter", CSV_GLOB)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False)
    else:
        reader = reader.option("inferSchema", infer_schema)
    # "NaN" text reads back as a floating-point NaN, as the writer emits it.
    return reader.option("mode", "FAILFAST").csv(path)


def _suffix_expr(path_col):
    lower = F.lower(path_col)
    return (
        F.when(lower.endswith(".csv.gz"), F.lit(".csv.gz"))
        .when(lower.endswith(".json.gz"), F.lit(".json.gz"))
        .otherwise(F.regexp_extract(lower, r"(\.[^./]*)$", 1))
    )


def detect_format(spark: SparkSession, folder: str) -> str:
    """Find the single data format of a folder's files by their endings."""
    listing = (
        spark.read.format("binaryFile")
        .load(folder)
        .select(_suffix_expr(F.col("path")).alias("suffix"))
        .distinct()
    )
    # Bounded: at most one row per distinct file ending.
    suffixes = [r.suffix for r in listing.collect()]
    formats = sorted({_SUFFIX_FORMATS[s] for s in suffixes if s in _SUFFIX_FORMATS})
    if not formats:
        raise FolderFormatError(f"no readable data file in {folder}")
    if len(formats) > 1:
        raise FolderFormatError(f"mixed data formats {formats} in {folder}; name one")
    return formats[0]


def load_folder(
    spark: SparkSession,
    folder: str,
    fmt: str | None = None,
    schema: StructType | None = None,
    header: bool = True,
) -> DataFrame:
    """Read every file of ``folder`` in one format, ignoring other endings.

    A single file path is accepted as well; its ending picks the reader.
    Raises ``FolderFormatError`` when nothing matches.  CSV columns go by position, so
    reading fails if a header names other columns than ``schema``, or in another order.
    """
    if fmt is None:
        fmt = detect_format(spark, folder)
    if fmt not in _GLOBS:
        raise FolderFormatError(f"unsupported format {fmt!r}")
    reader = spark.read.format(fmt)
    if not _is_single_file(folder, fmt):
        reader = reader.option("pathGlobFilter", _GLOBS[fmt])
        listing = spark.read.format("binaryFile").option("pathGlobFilter", _GLOBS[fmt])
        if schema is not None and listing.load(folder).select("path").isEmpty():
            raise FolderFormatError(f"no {fmt} file in {folder}")  # with a schema, Spark would return no rows
    if fmt == "csv":
        reader = reader.option("header", header).option("escape", '"').option("mode", "FAILFAST")
        reader = reader.option("enforceSchema", False)
        if schema is None:
            reader = reader.option("inferSchema", True)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        return reader.load(folder)
    except Exception as err:  # Spark raises an analysis error for an empty match
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            raise FolderFormatError(f"no {fmt} file in {folder}") from err
        raise


def _is_single_file(path: str, fmt: str) -> bool:
    lower = path.lower().rstrip("/")
    return any(lower.endswith(s) for s, f in _SUFFIX_FORMATS.items() if f == fmt)
