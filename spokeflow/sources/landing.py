"""Delivered CSV files: routing by file name, positional parsing and landing.

Files arrive either as a table of lines (``source_file, line_no, line``) or as
files in a landing folder.  Lines are split with one regular expression on the
JVM, so parsing runs inside whole-stage code generation with no Python.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import NULL_TOKENS
from ..specs import ALL_DOMAINS, LINEAGE, DomainSpec, domain

# A file belongs to a domain when its whole name matches this pattern
# (case-sensitive, any prefix allowed).
ROUTE_PATTERN = r"^.*(stations|bikes|users|rentals)_(master|inc)\.csv$"

# One field after a comma: a quoted section (opened by a double quote that is
# the first non-space character, closed by the next lone quote, "" inside) and
# any text up to the next comma, or plain text up to the next comma.  Lines are
# prefixed with a comma so every field, the first included, starts with one.
# Possessive repeats keep the matcher from recursing over long quoted sections.
FIELD_PATTERN = r',([ \t]*"(?:[^"]++|"")*+(?:"[^,]*|$)|[^,]*)'

EXPECTED_FIELDS = {spec.name: spec.expected_fields for spec in ALL_DOMAINS}

# Landing folders are dated landing/YYYY/MM/DD/...; the batch loads at 05:00.
PATH_DATE = r"(^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})/"


def route(source_file: Column) -> tuple[Column, Column]:
    """(domain, kind) of a file name; both NULL when the file is ignored."""
    matched = source_file.rlike(ROUTE_PATTERN)
    dom = F.when(matched, F.regexp_extract(source_file, ROUTE_PATTERN, 1))
    kind = F.when(matched, F.regexp_extract(source_file, ROUTE_PATTERN, 2))
    return dom, kind


def route_files(lines: DataFrame) -> DataFrame:
    """One row per delivered file: its domain and kind, or NULLs, and line count."""
    dom, kind = route(F.col("source_file"))
    return (lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"))
            .select("source_file", dom.alias("domain"), kind.alias("kind"), "lines"))


def _clean_field(raw: Column) -> Column:
    t = F.trim(raw)
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), '""', '"')
    value = F.trim(F.when(quoted, inner).otherwise(t))
    return F.when(~value.isin(*NULL_TOKENS), value)


def split_fields(line: Column) -> Column:
    """The cleaned fields of one CSV line, in file order."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _clean_field)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Data lines of routed files with their fields and the expected count.

    Header lines (line 1) and lines of ignored files are left out.
    """
    dom, _ = route(F.col("source_file"))
    expected = F.create_map(*[x for name, n in EXPECTED_FIELDS.items()
                              for x in (F.lit(name), F.lit(n))])
    return (lines.where(F.col("source_file").rlike(ROUTE_PATTERN) & (F.col("line_no") > 1))
            .select("source_file", "line_no", dom.alias("domain"),
                    split_fields(F.col("line")).alias("fields"))
            .withColumn("expected", expected[F.col("domain")])
            .withColumn("field_count", F.size("fields")))


def land_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines: those whose field count is the domain's column count."""
    return (parse_lines(lines).where(F.col("field_count") == F.col("expected"))
            .select("source_file", "line_no", "domain", "fields"))


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines of routed files, with the count found and expected."""
    return (parse_lines(lines).where(F.col("field_count") != F.col("expected"))
            .select("source_file", "line_no", "domain",
                    F.col("field_count").cast("int").alias("field_count"),
                    F.col("expected").cast("int").alias("expected")))


def load_id_from_path(source_file: Column) -> Column:
    """Batch id of a dated landing path, ``ld-YYYY-MM-DD-0500``."""
    y = F.regexp_extract(source_file, PATH_DATE, 2)
    m = F.regexp_extract(source_file, PATH_DATE, 3)
    d = F.regexp_extract(source_file, PATH_DATE, 4)
    return F.when(y != "", F.concat(F.lit("ld-"), y, F.lit("-"), m, F.lit("-"), d, F.lit("-0500")))


def loaded_at_from_path(source_file: Column) -> Column:
    y = F.regexp_extract(source_file, PATH_DATE, 2)
    m = F.regexp_extract(source_file, PATH_DATE, 3)
    d = F.regexp_extract(source_file, PATH_DATE, 4)
    text = F.concat(y, F.lit("-"), m, F.lit("-"), d, F.lit(" 05:00:00"))
    return F.when(y != "", text.try_cast("timestamp_ntz"))


def bind_raw(landed: DataFrame, spec: DomainSpec,
             load_id: Column | None = None, loaded_at: Column | None = None) -> DataFrame:
    """Raw landing rows of one domain: lineage plus positional text columns."""
    src = F.col("source_file")
    rows = landed.where(F.col("domain") == spec.name)
    cols = [(load_id if load_id is not None else load_id_from_path(src)).alias("_load_id"),
            (loaded_at if loaded_at is not None else loaded_at_from_path(src)).alias("_loaded_at"),
            src.alias("_source_file")]
    cols += [F.col("fields").getItem(i).alias(name) for i, name in enumerate(spec.columns)]
    return rows.select(*cols)


def raw_schema(spec: DomainSpec) -> T.StructType:
    """Fixed positional all-text schema of a domain's CSV files."""
    return T.StructType([T.StructField(c, T.StringType()) for c in spec.columns])


def read_csv_files(spark: SparkSession, root: str, domain_name: str,
                   load_id: str, loaded_at) -> DataFrame:
    """Read a domain's ``*<domain>_{master,inc}.csv`` files under ``root``.

    Columns bind by position to an explicit all-text schema (never inferred);
    lines with the wrong field count are dropped; fields are trimmed and the
    null spellings become NULL.  Lineage columns are added.
    """
    spec = domain(domain_name)
    schema = raw_schema(spec)
    reader = (spark.read.schema(schema)
              .option("header", True).option("enforceSchema", True)
              .option("quote", '"').option("escape", '"')
              .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True)
              .option("mode", "DROPMALFORMED")
              # Column pruning lets short and long rows pass as valid; read every column.
              .option("columnPruning", False)
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", f"*{spec.name}_{{master,inc}}.csv"))
    df = reader.csv(root)
    cleaned = [F.when(~F.trim(F.col(c)).isin(*NULL_TOKENS), F.trim(F.col(c))).alias(c)
               for c in spec.columns]
    return (df.select(F.lit(load_id).alias("_load_id"),
                    F.lit(loaded_at).cast("timestamp_ntz").alias("_loaded_at"),
                    F.col("_metadata.file_path").alias("_source_file"), *cleaned))



def ingest_raw(spark: SparkSession, root: str, domain_name: str, load_id: str, loaded_at,
               raw_path: str) -> int:
    """Reads a domain's delivered CSV files and adds them to its raw table,
    partitioned by ``_load_id`` and delivered folder; returns the number of
    rows landed from the folder.

    Reading the same folder again replaces its own rows only, so a retried
    ingest does not duplicate rows and other folders of the batch stay.
    """
    folder = hashlib.md5(root.rstrip("/").encode()).hexdigest()
    rows = read_csv_files(spark, root, domain_name, load_id, loaded_at).withColumn("_folder", F.lit(folder))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_load_id", "_folder").parquet(raw_path))
    return (spark.read.parquet(raw_path)
            .where((F.col("_load_id") == load_id) & (F.col("_folder") == folder)).count())


__all__ = ["LINEAGE", "route_files", "parse_lines", "land_lines", "quarantine_lines",
           "bind_raw", "read_csv_files", "ingest_raw", "split_fields"]


# Reference SQL (DuckDB) of route_files over the delivered lines table.
ROUTE_LANDING_FILES_SQL = r"""
SELECT source_file,
       CASE WHEN regexp_full_match(source_file, '.*(stations|bikes|users|rentals)_(master|inc)\.csv')
            THEN regexp_extract(source_file, '(stations|bikes|users|rentals)_(master|inc)\.csv$', 1) END AS domain,
       CASE WHEN regexp_full_match(source_file, '.*(stations|bikes|users|rentals)_(master|inc)\.csv')
            THEN regexp_extract(source_file, '(stations|bikes|users|rentals)_(master|inc)\.csv$', 2) END AS kind,
       count(*)::BIGINT AS lines
FROM landing_lines GROUP BY source_file
"""
