"""File sources and sinks.

Readers take a declared schema wherever the caller has one, so no inference
pass is run and text stays text. Writers replace earlier output unless told
to append, and keep values exactly (no trimming, nulls kept).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep values exactly: quotes doubled inside quoted fields,
# no white-space trimming on write, empty strings quoted so they differ from nulls.
CSV_EXACT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "emptyValue": '""'}
# Read-side stand-in for a quoted empty field (a private-use code point), turned back into "" after parsing,
# so that an empty string and a null (an unquoted empty field) stay different.
EMPTY_FIELD = "\ue000"
# A field with a line break spans lines, so a file cannot be split between tasks. Writers keep files short enough for one.
FILE_ROWS = 1_000_000


def _line_options(multi_line: bool) -> dict[str, str]:
    """With ``multi_line`` only a line feed outside quotes ends a record, as the writers here end them."""
    return {"multiLine": "true", "lineSep": "\n"} if multi_line else {}


def _restore_empty(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(F.col(f.name) == EMPTY_FIELD, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields])


def read_json_lines(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """One JSON record per line (splittable)."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(path)


def read_json_array(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame:
    """Each file holds one JSON array (or one object), possibly indented; parsed per file."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.option("multiLine", "true").json(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType | None = None, header: bool = True,
             multi_line: bool = False) -> DataFrame:
    """UTF-8 CSV with a header row and doubled quotes; typed by ``schema`` or left as text.

    ``multi_line`` keeps line breaks inside quoted fields; each file is then read by one task.
    """
    reader = spark.read.options(header=str(header).lower(), escape='"', emptyValue=EMPTY_FIELD,
                                **_line_options(multi_line))
    if schema is not None:
        reader = reader.schema(schema)
    return _restore_empty(reader.csv(path))


def read_csv_dialect(spark: SparkSession, path: str, sep: str, quote: str, schema=None, header: bool = True,
                     multi_line: bool = False) -> DataFrame:
    """CSV in a caller's dialect; inside quoted fields the quote character is doubled."""
    reader = spark.read.options(header=str(header).lower(), sep=sep, quote=quote, escape=quote,
                                emptyValue=EMPTY_FIELD, **_line_options(multi_line))
    if schema is not None:
        reader = reader.schema(schema)
    return _restore_empty(reader.csv(path))


def read_csv_named(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ",", quote: str = '"',
                   multi_line: bool = False) -> DataFrame:
    """Discard the header line and name (and type) the columns by position from ``schema``."""
    return _restore_empty(spark.read.options(header="true", enforceSchema="true", sep=sep, quote=quote, escape=quote,
                                             emptyValue=EMPTY_FIELD, **_line_options(multi_line))
                          .schema(schema).csv(path))


def read_lines(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """One row per line in column ``value``; with ``missing_ok`` a missing path reads as no rows."""
    try:
        return spark.read.text(path)
    except Exception as err:  # the reader reports a missing path as an analysis error
        if missing_ok and "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], "value string")
        raise


def read_xml(spark: SparkSession, path: str, row_tag: str, schema: str | T.StructType | None = None,
             keep_spaces: bool = True) -> DataFrame:
    """Every element with tag ``row_tag`` as a row: attributes as ``_name`` fields, text as ``_VALUE``."""
    reader = spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces",
                                                                       str(not keep_spaces).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def from_records(spark: SparkSession, data, schema: str | T.StructType) -> DataFrame:
    """A table from dicts, tuples, zipped columns or a pandas frame, with a declared schema."""
    if isinstance(data, pd.DataFrame):
        return spark.createDataFrame(data, schema=schema)
    rows = list(data)
    if rows and isinstance(rows[0], dict):
        names = (schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)).fieldNames()
        rows = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(rows, schema=schema)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True, **options) -> None:
    """CSV with a header and no index column; fields are quoted when needed, quotes doubled."""
    df.write.mode(mode).options(**{"header": str(header).lower(), "maxRecordsPerFile": FILE_ROWS, **CSV_EXACT,
                                   **options}).csv(path)


def write_csv_dialect(df: DataFrame, path: str, sep: str, quote: str, header_names: Sequence[str] | None = None,
                      mode: str = "overwrite") -> None:
    """Delimited text in a caller's dialect; ``header_names`` renames the header row only."""
    out = df.toDF(*header_names) if header_names else df
    out.write.mode(mode).options(header="true", sep=sep, quote=quote, escape=quote, emptyValue=quote * 2,
                                 maxRecordsPerFile=FILE_ROWS, ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON Lines with every field present: nulls are written as null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def _array_file(rows: Iterable[pd.DataFrame]):
    """Frame the JSON records of one partition as one indented JSON array (one file per partition)."""
    first = True
    yield pd.DataFrame({"value": ["["]})
    for batch in rows:
        lines = []
        for record in batch["record"]:
            body = json.dumps(json.loads(record), ensure_ascii=False, indent=2).replace("\n", "\n  ")
            lines.append(("  " if first else ",\n  ") + body)
            first = False
        if lines:
            yield pd.DataFrame({"value": ["".join(lines)]})
    yield pd.DataFrame({"value": ["]"]})


def write_json_array(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Each output file is one indented JSON array of the partition's records, nulls written as null."""
    records = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))
    records.mapInPandas(_array_file, "value string").write.mode(mode).text(path)


def write_lines(df: DataFrame, path: str, mode: str = "overwrite", column: str | None = None) -> None:
    """One value per line; ``mode`` is overwrite or append."""
    col = column or df.columns[0]
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).text(path)


def write_xml(df: DataFrame, path: str, root_tag: str, row_tag: str, mode: str = "overwrite") -> None:
    """Records as XML: one root element per file and one ``row_tag`` element per row."""
    df.write.mode(mode).format("xml").option("rootTag", root_tag).option("rowTag", row_tag).save(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """A Parquet table at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def append_mapped(df: DataFrame, target: str, mapping: dict[str, object], batch_rows: int = 1_000_000) -> None:
    """Append every row of ``df`` to the Parquet table at ``target``, mapping source fields to target columns.

    ``mapping`` gives each target column a source column name or a Column
    expression; rows are written in files of at most ``batch_rows`` rows.
    """
    cols = [(F.col(src) if isinstance(src, str) else src).alias(dst) for dst, src in mapping.items()]
    df.select(*cols).write.mode("append").option("maxRecordsPerFile", batch_rows).parquet(target)
