"""Loan application reports and the approval model.

The loans table is what ``load_loans`` writes: one row per Application_ID with
the ten columns exactly as the loan API returned them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.text import lenient_number, recode, strip_ws
from cardlake.operators.aggregates import rate_by
from cardlake.operators.ordering import head, tail

LOAN_COLUMNS = ["Application_ID", "Gender", "Married", "Dependents", "Education", "Self_Employed",
                "Credit_History", "Property_Area", "Income", "Application_Status"]
# Fixed amounts standing for the income bands; any other text counts as the middle band.
INCOME_AMOUNTS = {"low": 25000, "medium": 50000, "high": 100000}
OTHER_INCOME = 50000


def loans_table(records: DataFrame) -> DataFrame:
    """One row per application; repeated records are identical copies."""
    return records.select(*LOAN_COLUMNS).distinct()


def loan_application_list(loans: DataFrame, application_id: str | None = None) -> DataFrame:
    """All applications, or the one with an exactly matching id."""
    rows = loans.select(*LOAN_COLUMNS)
    return rows if application_id is None else rows.where(F.col("Application_ID") == application_id)


def approval_rate_by_self_employment(loans: DataFrame) -> DataFrame:
    """Approval rate per raw Self_Employed value, labelled after grouping (labels may repeat)."""
    rates = rate_by(loans, ["Self_Employed"], F.col("Application_Status") == "Y", "approved", "total",
                    "approval_rate")
    label = F.when(F.lower(strip_ws("Self_Employed")) == "yes", "Self-Employed").otherwise("Not Self-Employed")
    return rates.select("Self_Employed", label.alias("label"), "approved", "total", "approval_rate")


def applications_by_property_area(loans: DataFrame) -> DataFrame:
    return loans.groupBy("Property_Area").agg(F.count(F.lit(1)).alias("applications"))


def average_income_by_education(loans: DataFrame) -> DataFrame:
    """Mean income per education with bands mapped to fixed amounts; null incomes left out."""
    amount = recode("Income", INCOME_AMOUNTS, OTHER_INCOME).cast("double")
    return (loans.where(F.col("Income").isNotNull()).groupBy("Education")
            .agg(F.avg(amount).alias("avg_income")))


def income_diagnostics(loans: DataFrame) -> DataFrame:
    """Text extremes and lenient numeric means of Income, per education and over all rows.

    The overall row has a null Education (a rollup's grand total).
    """
    value = lenient_number("Income")
    return (loans.where(F.col("Income").isNotNull()).rollup("Education")
            .agg(F.min("Income").alias("min_income"), F.max("Income").alias("max_income"),
                 F.avg(value).alias("avg_income"), F.avg(value * F.lit(1000)).alias("avg_scaled")))


def loan_head_tail(loans: DataFrame, n: int = 5) -> DataFrame:
    """The first and last ``n`` applications by id, each numbered 1..n in ascending order."""
    first = head(loans.select(*LOAN_COLUMNS), ["Application_ID"], n).withColumn("part", F.lit("head"))
    last = tail(loans.select(*LOAN_COLUMNS), ["Application_ID"], n).withColumn("part", F.lit("tail"))
    return first.unionByName(last).select("part", "position", *LOAN_COLUMNS)


# Categorical inputs of the approval model.
MODEL_FEATURES = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area", "Income"]


def _holdout(key: str, test_percent: int) -> F.Column:
    """A deterministic split by hashing the application id, so reruns hold out the same rows."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < F.lit(test_percent)


def loan_approval_model(loans: DataFrame, test_percent: int = 20, max_iter: int = 50):
    """Fit a logistic regression for Application_Status on the other fields and score every application.

    Categories are indexed (unknown and null values get their own slot) and
    one-hot encoded; Credit_History is used as a number with a missing flag.
    Returns ``(scored, model)`` where ``scored`` has Application_ID,
    Application_Status, split (train or test), approval_probability and
    predicted_status.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    prepared = loans.select(
        "Application_ID", "Application_Status",
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in MODEL_FEATURES],
        F.coalesce(F.col("Credit_History").cast("double"), F.lit(0.0)).alias("credit_history"),
        F.col("Credit_History").isNull().cast("double").alias("credit_history_missing"),
        (F.col("Application_Status") == "Y").cast("double").alias("label"),
        F.when(_holdout("Application_ID", test_percent), "test").otherwise("train").alias("split"),
    )
    indexer = StringIndexer(inputCols=MODEL_FEATURES, outputCols=[f"{c}_idx" for c in MODEL_FEATURES], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in MODEL_FEATURES],
                            outputCols=[f"{c}_vec" for c in MODEL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in MODEL_FEATURES]
                                + ["credit_history", "credit_history_missing"], outputCol="features")
    classifier = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01)
    train = prepared.where(F.col("split") == "train").persist()
    model = Pipeline(stages=[indexer, encoder, assembler, classifier]).fit(train)
    train.unpersist()
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(prepared).select(
        "Application_ID", "Application_Status", "split",
        vector_to_array("probability")[1].alias("approval_probability"),
        F.when(F.col("prediction") == 1.0, "Y").otherwise("N").alias("predicted_status"),
    )
    return scored, model


# Reference SQL (DuckDB).
_LOANS = "WITH loans AS (SELECT DISTINCT * FROM loan_apps)"
LOAN_APPLICATION_LIST_SQL = f"{_LOANS} SELECT * FROM loans"
APPROVAL_RATE_BY_SELF_EMPLOYMENT_SQL = f"""{_LOANS}
SELECT Self_Employed,
       CASE WHEN lower(trim(Self_Employed, ' ' || chr(9) || chr(10) || chr(13))) = 'yes'
            THEN 'Self-Employed' ELSE 'Not Self-Employed' END AS label,
       count(*) FILTER (WHERE Application_Status = 'Y') AS approved, count(*) AS total,
       100.0 * count(*) FILTER (WHERE Application_Status = 'Y') / count(*) AS approval_rate
FROM loans GROUP BY Self_Employed"""
APPLICATIONS_BY_PROPERTY_AREA_SQL = f"{_LOANS} SELECT Property_Area, count(*) AS applications FROM loans GROUP BY 1"
AVERAGE_INCOME_BY_EDUCATION_SQL = f"""{_LOANS}
SELECT Education, avg(CASE Income WHEN 'low' THEN 25000 WHEN 'medium' THEN 50000 WHEN 'high' THEN 100000
                                  ELSE 50000 END)::DOUBLE AS avg_income
FROM loans WHERE Income IS NOT NULL GROUP BY Education"""
LOAN_HEAD_TAIL_SQL = f"""{_LOANS},
h AS (SELECT 'head' AS part, CAST(row_number() OVER (ORDER BY Application_ID) AS INTEGER) AS position, *
      FROM (SELECT * FROM loans ORDER BY Application_ID LIMIT 5)),
t AS (SELECT 'tail' AS part, CAST(row_number() OVER (ORDER BY Application_ID) AS INTEGER) AS position, *
      FROM (SELECT * FROM loans ORDER BY Application_ID DESC LIMIT 5))
SELECT * FROM h UNION ALL SELECT * FROM t"""
INCOME_DIAGNOSTICS_SQL = f"""{_LOANS},
v AS (SELECT Education, Income,
             coalesce(try_cast(regexp_extract(Income, '^\\s*([+-]?(?:\\d+(?:\\.\\d*)?|\\.\\d+)(?:[eE][+-]?\\d+)?)', 1)
                               AS DOUBLE), 0) AS n
      FROM loans WHERE Income IS NOT NULL)
SELECT Education, min(Income) AS min_income, max(Income) AS max_income, avg(n) AS avg_income,
       avg(n * 1000) AS avg_scaled
FROM v GROUP BY ROLLUP (Education)"""
