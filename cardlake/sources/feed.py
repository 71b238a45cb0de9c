"""Landed card-feed lines: JSON parsing with declared field types and a quarantine for bad lines.

Each line should hold one JSON object with the nine card-transaction fields.
Lines are parsed once into a VARIANT, so a field's JSON type can be checked
before it is read: integers must be JSON integers, text must be JSON strings,
and the value may be a JSON number or a string holding a decimal number. A
missing field or a JSON null reads as null; extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions.text import EDGE_SPACE

# Field name, Spark type and the JSON kind it must have.
FEED_FIELDS = [
    ("TRANSACTION_ID", "bigint", "integer"),
    ("CREDIT_CARD_NO", "string", "string"),
    ("YEAR", "int", "integer"),
    ("MONTH", "int", "integer"),
    ("DAY", "int", "integer"),
    ("CUST_SSN", "bigint", "integer"),
    ("BRANCH_CODE", "bigint", "integer"),
    ("TRANSACTION_TYPE", "string", "string"),
    ("TRANSACTION_VALUE", "double", "number_or_decimal_text"),
]
FEED_RECORD_SCHEMA = ", ".join(f"{name} {kind}" for name, kind, _ in FEED_FIELDS)
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def _typed(field: Column, kind: Column, spark_type: str, rule: str) -> tuple[Column, Column]:
    """The typed value of one extracted field and whether it breaks its rule.

    ``field`` is the field as a VARIANT (null when absent) and ``kind`` its JSON
    type from ``schema_of_variant`` (``VOID`` for a JSON null).
    """
    absent = kind.isNull() | (kind == "VOID")
    if rule == "integer":
        value = F.try_variant_get(field, "$", spark_type)
        bad = ~absent & ((kind != "BIGINT") | value.isNull())
    elif rule == "string":
        value = F.try_variant_get(field, "$", "string")
        bad = ~absent & (kind != "STRING")
    else:
        text = F.try_variant_get(field, "$", "string")
        numeric = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        decimal_text = (kind == "STRING") & text.rlike(DECIMAL_TEXT)
        value = F.when(numeric, F.try_variant_get(field, "$", "double")).when(decimal_text, text.try_cast("double"))
        bad = ~absent & ~(numeric | decimal_text)
    return F.when(~absent, value), bad


def parse_feed_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse landed lines (``file_name, line_no, line``).

    Returns every non-blank line with ``good`` (a JSON object whose fields all
    have the right types), ``problem`` (why a bad line is bad, null on good
    lines) and the nine typed fields; callers use the fields of good lines
    only. Parsing is staged so each field is extracted and typed once: line to
    VARIANT, fields and their JSON kinds, typed values and rule flags, problem.
    """
    blank = F.regexp_replace(F.col("line"), EDGE_SPACE, "") == ""
    keep = ["file_name", "line_no", "line"]
    names = [name for name, _, _ in FEED_FIELDS]
    # The parser ignores what follows a value, so the line goes into an array whose end must come right after it.
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(',"<end>"]')))
    whole = F.try_variant_get("_wrapped", "$[1]", "string") == "<end>"
    docs = lines.where(~blank).select(*keep, wrapped.alias("_wrapped")).select(
        *keep, F.when(whole, F.try_variant_get("_wrapped", "$[0]", "variant")).alias("_doc"))
    fields = docs.select(*keep, F.col("_doc").isNull().alias("_not_json"),
                         F.schema_of_variant("_doc").alias("_doc_kind"),
                         *[F.try_variant_get("_doc", f"$.{n}", "variant").alias(f"_f_{n}") for n in names])
    kinds = fields.select(*keep, "_not_json", "_doc_kind", *[f"_f_{n}" for n in names],
                          *[F.schema_of_variant(f"_f_{n}").alias(f"_k_{n}") for n in names])
    checked = []
    for name, spark_type, rule in FEED_FIELDS:
        value, bad = _typed(F.col(f"_f_{name}"), F.col(f"_k_{name}"), spark_type, rule)
        checked += [value.alias(name), bad.alias(f"_bad_{name}")]
    typed = kinds.select(*keep, "_not_json",
                         F.coalesce(F.col("_doc_kind").startswith("OBJECT"), F.lit(False)).alias("_object"),
                         *checked)
    flagged = typed.select(*keep, "_not_json", "_object", *names, F.array_compact(F.array(
        *[F.when(F.col(f"_bad_{n}"), F.lit(n)) for n in names])).alias("_wrong"))
    problem = (F.when(F.col("_not_json"), F.lit("not json")).when(~F.col("_object"), F.lit("not an object"))
               .when(F.size("_wrong") > 0, F.concat(F.lit("wrong type: "), F.array_join("_wrong", ","))))
    out = flagged.select(*keep, problem.alias("problem"), *names)
    return out.select(*keep, F.col("problem").isNull().alias("good"), "problem", *names)


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad lines with their file, line number, text and problem.

    When both the quarantine and the records are needed, persist ``parsed`` first
    so the lines are parsed once.
    """
    return parsed.where(~F.col("good")).select("file_name", "line_no", "line", "problem")


def feed_records(parsed: DataFrame, *keep: str) -> DataFrame:
    """Good records, identical line texts kept once at their first (file_name, line_no), with the columns in ``keep``.

    The rank filter sits directly on the window, so Spark keeps only the first
    copy of each line per partition before the shuffle (a partial window group
    limit): a line repeated on a third of all rows still sends one row per
    partition. The ``good`` filter stays above the window, so parsing is not
    pulled back below an earlier repartition.
    """
    first = Window.partitionBy("line").orderBy("file_name", "line_no")
    once = parsed.withColumn("_copy", F.row_number().over(first)).where((F.col("_copy") == 1) & F.col("good"))
    return once.select(*[name for name, _, _ in FEED_FIELDS],
                       F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line"), *keep)


def first_delivery(records: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One record per TRANSACTION_ID, from its first delivery (records without an id left out)."""
    order = order or ["source_file", "source_line"]
    w = Window.partitionBy("TRANSACTION_ID").orderBy(*order)
    return (records.where(F.col("TRANSACTION_ID").isNotNull())
            .withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n"))


def delivery_day(source_file) -> Column:
    """The date of the ``YYYY-MM-DD`` folder in a landed file's path."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.try_to_date(F.regexp_extract(c, r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd")
