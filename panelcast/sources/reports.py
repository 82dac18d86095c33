"""The declared report schema and the two ways reports arrive.

Reports come as a bulk export (a Parquet table) and as CSV update drops, one
text line per row. Both carry the same 22 columns; the drops use header names
with spaces and the export uses lower-case snake case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 22 report columns in export order: (export name, drop-file name, Spark type).
# Unsigned source types are widened one step since Spark has no unsigned types.
REPORT_COLUMNS: list[tuple[str, str, str]] = [
    ("id", "ID", "bigint"),
    ("case_number", "Case_Number", "string"),
    ("date", "Date", "string"),
    ("block", "Block", "string"),
    ("iucr", "IUCR", "string"),
    ("primary_type", "Primary_Type", "string"),
    ("description", "Description", "string"),
    ("location_description", "Location_Description", "string"),
    ("arrest", "Arrest", "string"),
    ("domestic", "Domestic", "string"),
    ("beat", "Beat", "int"),
    ("district", "District", "int"),
    ("ward", "Ward", "smallint"),
    ("community_area", "Community_Area", "smallint"),
    ("fbi_code", "FBI_Code", "string"),
    ("x_coordinate", "X_Coordinate", "bigint"),
    ("y_coordinate", "Y_Coordinate", "bigint"),
    ("year", "Year", "int"),
    ("updated_on", "Updated_On", "string"),
    ("latitude", "Latitude", "decimal(11,9)"),
    ("longitude", "Longitude", "decimal(11,9)"),
    ("location", "Location", "string"),
]
EXPORT_NAMES = [c[0] for c in REPORT_COLUMNS]
CSV_NAMES = [c[1] for c in REPORT_COLUMNS]

# Columns the export declares NOT NULL.
NOT_NULL_COLUMNS = ["id", "date", "block", "iucr", "primary_type", "description",
                    "arrest", "domestic", "beat", "fbi_code", "year", "updated_on"]

TABLES = ["incident_reports", "report_updates", "model_catalog", "forecast_outputs",
          "scoring_requests"]


def report_schema(names: list[str] | None = None) -> T.StructType:
    names = names or EXPORT_NAMES
    return T.StructType.fromDDL(", ".join(
        f"`{n}` {t}" for n, (_, _, t) in zip(names, REPORT_COLUMNS)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_reports(spark: SparkSession, data_dir: str, table: str = "incident_reports") -> DataFrame:
    """The export under its declared schema (a no-op cast when the file agrees)."""
    raw = read_table(spark, data_dir, table)
    return raw.select([F.col(n).cast(t).alias(n) for n, _, t in REPORT_COLUMNS])


def _field_count(line: Column) -> Column:
    """Number of comma-separated fields, ignoring commas inside double quotes."""
    # A doubled quote closes one quoted stretch and opens the next, so none needs to be recognised.
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def parse_drop_lines(lines: DataFrame, line_col: str = "line",
                     names: list[str] | None = None) -> DataFrame:
    """Split CSV lines into the 22 typed report columns.

    Keeps every input column and adds: the typed fields (named by ``names``,
    the drop-file names by default), ``n_fields`` and ``bad_reasons``, the list
    of reasons a line cannot be applied as a report version (empty when good).
    Fields split on commas outside double quotes; a doubled quote inside
    quotes is one quote. Empty fields, missing trailing fields and text that
    does not convert give NULL; fields past the 22nd are ignored.
    """
    from panelcast.functions.calendar import parse_report_time

    names = names or CSV_NAMES
    raw_schema = ", ".join(f"`c{i}` string" for i in range(len(REPORT_COLUMNS)))
    opts = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    parsed = lines.withColumn("_f", F.from_csv(F.col(line_col), raw_schema, opts))
    typed = []
    checks = []
    for i, ((export, _, typ), name) in enumerate(zip(REPORT_COLUMNS, names)):
        raw = F.col(f"_f.c{i}")
        if typ == "string":
            typed.append(raw.alias(name))
        else:
            value = F.expr(f"try_cast(_f.c{i} AS {typ})")
            typed.append(value.alias(name))
            if export != "id":
                checks.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"bad_{export}")))
    n_fields = _field_count(F.col(line_col))
    id_value = F.expr("try_cast(_f.c0 AS bigint)")
    reasons = [
        F.when(n_fields != len(REPORT_COLUMNS), F.lit("field_count")),
        F.when(id_value.isNull(), F.lit("bad_id")),
        F.when(parse_report_time(F.col("_f.c2")).isNull(), F.lit("bad_date")),
        F.when(parse_report_time(F.col("_f.c18")).isNull(), F.lit("bad_updated_on")),
        *checks,
    ]
    keep = [F.col(c) for c in lines.columns]
    return parsed.select(
        *keep, *typed, n_fields.alias("n_fields"),
        F.filter(F.array(*reasons), lambda x: x.isNotNull()).alias("bad_reasons"))


def read_report_csv(spark: SparkSession, path: str, strict: bool = False,
                    names: list[str] | None = None) -> DataFrame:
    """Read report CSV files (one header line each) under the declared schema.

    Columns are taken by position, so header spellings do not matter. Fields
    are read as text and converted with ``try_cast``: a field that does not
    fit its type becomes NULL while the rest of the row is kept. With
    ``strict`` a row with the wrong number of fields fails the read instead.
    """
    names = names or EXPORT_NAMES
    text_schema = ", ".join(f"`c{i}` string" for i in range(len(REPORT_COLUMNS)))
    raw = (spark.read.schema(text_schema)
           .options(header=True, sep=",", quote='"', escape='"',
                    mode="FAILFAST" if strict else "PERMISSIVE")
           .csv(path))
    cols = []
    for i, ((_, _, typ), name) in enumerate(zip(REPORT_COLUMNS, names)):
        c = F.col(f"c{i}")
        cols.append((c if typ == "string" else c.try_cast(typ)).alias(name))
    return raw.select(*cols)
