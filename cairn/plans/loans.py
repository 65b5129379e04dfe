"""Jobs over loan applications: profiling, feature preparation and evaluation.

The evaluation jobs score every application with a fixed rule (credit
history and property area), so the metrics can be checked exactly without
fitting a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators import features, metrics, profile
from cairn.sources.tables import read_table

NUMERIC = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]
CATEGORICAL = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area", "Loan_Status"]
INCOMES = ["ApplicantIncome", "CoapplicantIncome", "LoanAmount"]
SEED = 42


def loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "loan_applications")


def approved(df: DataFrame) -> DataFrame:
    """Add y = 1 for an approved application (Loan_Status 'Y'), else 0."""
    return df.withColumn("y", (F.col("Loan_Status") == "Y").cast("int"))


def rule_scores(df: DataFrame) -> DataFrame:
    """Score = 0.20 + 0.60·credit history (0.5 when unknown) + 0.10·semi-urban, in exact decimals.

    Adds y, score (decimal), pred = score >= 0.5 and score as a double ``p``.
    """
    c = F.coalesce(F.col("Credit_History").cast("decimal(10,4)"), F.lit("0.5").cast("decimal(10,4)"))
    s = F.when(F.col("Property_Area") == "Semiurban", 1).otherwise(0).cast("decimal(10,4)")
    score = (F.lit("0.20").cast("decimal(10,4)") + F.lit("0.60").cast("decimal(10,4)") * c
             + F.lit("0.10").cast("decimal(10,4)") * s)
    return (approved(df).withColumn("score", score)
            .withColumn("pred", (F.col("score") >= F.lit("0.5").cast("decimal(10,4)")).cast("int"))
            .withColumn("p", F.col("score").cast("double")))


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_scores(loans(spark, tables_dir))


# --- evaluation jobs ---

def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of actual against predicted class of the rule-scored applications."""
    return metrics.confusion_counts(scored(spark, tables_dir), "y", "pred", classes=[0, 1])


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy(scored(spark, tables_dir), "y", "pred")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(scored(spark, tables_dir), "y", "pred")


def f1_at_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.f1_at_thresholds(scored(spark, tables_dir), "y", "score", [0.5, 0.3])


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_curve(scored(spark, tables_dir), "y", "score")


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.roc_auc(scored(spark, tables_dir), "y", "score")


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC from binned scores; scores are made nearly distinct by a small income term."""
    df = scored(spark, tables_dir).withColumn(
        "score2", F.col("score").cast("double") + F.pmod(F.col("ApplicantIncome"), F.lit(997)) / 100000.0
    )
    return metrics.approx_roc_auc(df, "y", "score2")


def deviance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.deviance(scored(spark, tables_dir), "y", "p")


def r2_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R² of a fixed income-based loan amount prediction on the train and the test rows."""
    df = features.split_by_hash(loans(spark, tables_dir), "Loan_ID", 0.2, SEED)
    df = df.filter(F.col("LoanAmount").isNotNull()).withColumn(
        "prediction", (F.col("ApplicantIncome") + F.col("CoapplicantIncome")) / 40)
    return metrics.r2_by_group(df, "split", "LoanAmount", "prediction")


def cluster_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cluster_error_rates(scored(spark, tables_dir), "y", "pred")


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of three fixed rules: credit history, semi-urban area, always approve."""
    df = approved(loans(spark, tables_dir))
    preds = df.select("y", F.inline(F.array(
        F.struct(F.lit("credit").alias("model"), F.when(F.col("Credit_History") == 1, 1).otherwise(0).alias("pred")),
        F.struct(F.lit("area").alias("model"), F.when(F.col("Property_Area") == "Semiurban", 1).otherwise(0).alias("pred")),
        F.struct(F.lit("always_yes").alias("model"), F.lit(1).alias("pred")),
    )))
    return metrics.compare_models(preds, "model", "y", "pred")


# --- feature jobs ---

def factorize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"]
    df = loans(spark, tables_dir).select("Loan_ID", *cols)
    return features.factorize(df, cols, "Loan_ID").select(
        "Loan_ID", *[F.col(c).cast("int").alias(c) for c in cols])


def standard_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.standard_scale(loans(spark, tables_dir).select("Loan_ID", *INCOMES), INCOMES)


def minmax_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.minmax_scale(loans(spark, tables_dir).select("Loan_ID", *INCOMES), INCOMES)


def upsample_minority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.upsample_minority(loans(spark, tables_dir).select("Loan_ID", "Loan_Status"), "Loan_Status", SEED)


def downsample_majority(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.downsample_majority(loans(spark, tables_dir).select("Loan_ID", "Loan_Status"), "Loan_Status",
                                        "Loan_ID", SEED)


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    return features.sample_by_hash(loans(spark, tables_dir), "Loan_ID", n, SEED)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.split_by_hash(loans(spark, tables_dir).select("Loan_ID"), "Loan_ID", 0.2, SEED)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = ["Gender", "Married", "Dependents", "Self_Employed", "Credit_History"]
    return features.impute_mode(loans(spark, tables_dir).select("Loan_ID", *cols), cols)


# --- profiling jobs ---

def value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_counts(loans(spark, tables_dir), "Dependents")


def value_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.value_shares(loans(spark, tables_dir), "Loan_Status")


def group_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.group_means(loans(spark, tables_dir), "Loan_Status", NUMERIC)


def crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.crosstab(loans(spark, tables_dir), "Property_Area", "Loan_Status")


def describe_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe(loans(spark, tables_dir), NUMERIC)


def column_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_medians(loans(spark, tables_dir), NUMERIC)


def column_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.column_modes(loans(spark, tables_dir), CATEGORICAL)


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_counts(loans(spark, tables_dir))


def frame_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.frame_info(loans(spark, tables_dir))


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.distinct_counts(loans(spark, tables_dir))


def rows_with_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.rows_with_nulls(loans(spark, tables_dir))


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.drop_null_rows(loans(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.correlation_matrix(loans(spark, tables_dir), NUMERIC)


def histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.histogram(loans(spark, tables_dir), "ApplicantIncome", 16)


def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.kernel_density(loans(spark, tables_dir), "LoanAmount", 200)


def variance_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.variance_inflation(loans(spark, tables_dir), INCOMES)


def mutual_information(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.mutual_information(loans(spark, tables_dir), CATEGORICAL)


# --- SQL statements of the results (DuckDB), used to test the jobs ---

SCORED_SQL = """
SELECT *, CASE WHEN Loan_Status = 'Y' THEN 1 ELSE 0 END AS y,
       0.20 + 0.60 * coalesce(CAST(Credit_History AS DECIMAL(10,4)), 0.5)
            + 0.10 * CASE WHEN Property_Area = 'Semiurban' THEN 1 ELSE 0 END AS score
FROM loan_applications
"""
_S = f"WITH s0 AS ({SCORED_SQL}), s AS (SELECT *, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS pred FROM s0) "

CONFUSION_MATRIX_SQL = _S + """
SELECT a AS actual, p AS predicted, CAST((SELECT count(*) FROM s WHERE y = a AND pred = p) AS BIGINT) AS count
FROM (VALUES (0), (1)) t(a), (VALUES (0), (1)) u(p)
"""
ACCURACY_SQL = _S + """
SELECT count(*) AS n, count(*) FILTER (WHERE pred = y) AS correct,
       count(*) FILTER (WHERE pred = y) / count(*) AS accuracy,
       CAST((20000 * count(*) FILTER (WHERE pred = y) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS percent
FROM s
"""
CLASSIFICATION_REPORT_SQL = _S + """
, k AS (
  SELECT c, coalesce(CAST(count(*) FILTER (WHERE pred = c AND y = c) AS DOUBLE)
                     / nullif(count(*) FILTER (WHERE pred = c), 0), 0) AS precision,
            coalesce(CAST(count(*) FILTER (WHERE pred = c AND y = c) AS DOUBLE)
                     / nullif(count(*) FILTER (WHERE y = c), 0), 0) AS recall,
            count(*) FILTER (WHERE y = c) AS support
  FROM s, (VALUES (0), (1)) t(c) GROUP BY c),
f AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1 FROM k)
SELECT CAST(c AS VARCHAR) AS label, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
"""
F1_AT_THRESHOLD_SQL = f"WITH s AS ({SCORED_SQL}) " + """
SELECT CAST(t AS DOUBLE) AS threshold,
       coalesce(2.0 * count(*) FILTER (WHERE score >= t AND y = 1)
         / nullif(2 * count(*) FILTER (WHERE score >= t AND y = 1) + count(*) FILTER (WHERE score >= t AND y = 0)
                  + count(*) FILTER (WHERE score < t AND y = 1), 0), 0) AS f1,
       count(*) FILTER (WHERE (score >= t) = (y = 1)) / count(*) AS accuracy
FROM s, (VALUES (0.5), (0.3)) v(t) GROUP BY t
"""
ROC_CURVE_SQL = f"WITH s AS ({SCORED_SQL}) " + """
, g AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY score),
c AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
             sum(pos) OVER () AS P, sum(neg) OVER () AS N FROM g)
SELECT CAST(score AS DOUBLE) AS threshold, CASE WHEN N > 0 THEN fp / N END AS fpr,
       CASE WHEN P > 0 THEN tp / P END AS tpr FROM c
"""
ROC_AUC_SQL = f"WITH s AS ({SCORED_SQL}) " + """
, g AS (SELECT score, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY score),
c AS (SELECT *, sum(neg) OVER (ORDER BY score) - neg AS below FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg FROM c
"""
DEVIANCE_SQL = f"WITH s AS ({SCORED_SQL}) " + """
, q AS (SELECT y, least(greatest(CAST(score AS DOUBLE), 1e-15), 1 - 1e-15) AS p FROM s)
SELECT -avg(y * ln(p) + (1 - y) * ln(1 - p)) AS log_loss, -2 * avg(y * ln(p) + (1 - y) * ln(1 - p)) AS deviance FROM q
"""
TRAIN_TEST_SPLIT_SQL = """
WITH h AS (SELECT Loan_ID, ('0x' || substr(md5('42:' || Loan_ID), 1, 8))::BIGINT AS h FROM loan_applications),
r AS (SELECT Loan_ID, row_number() OVER (ORDER BY h, Loan_ID) AS pos, count(*) OVER () AS n FROM h)
SELECT Loan_ID, CASE WHEN pos <= floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS split FROM r
"""
R2_SCORE_SQL = "WITH sp AS (" + TRAIN_TEST_SPLIT_SQL + """), d AS (
  SELECT split, LoanAmount AS y, (ApplicantIncome + CoapplicantIncome) / 40 AS p
  FROM loan_applications JOIN sp USING (Loan_ID) WHERE LoanAmount IS NOT NULL)
SELECT split, count(*) AS n,
       CASE WHEN var_pop(y) * count(*) <> 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS r2
FROM d GROUP BY split
"""
CLUSTER_ERROR_RATES_SQL = _S + """
SELECT CAST(c AS VARCHAR) AS class, count(*) FILTER (WHERE pred = c AND y <> c) AS errors,
       count(*) FILTER (WHERE pred = c) AS predicted,
       CAST(count(*) FILTER (WHERE pred = c AND y <> c) AS DOUBLE) / nullif(count(*) FILTER (WHERE pred = c), 0) AS error_rate
FROM s, (VALUES (0), (1)) t(c) GROUP BY c
UNION ALL SELECT 'all', count(*) FILTER (WHERE pred <> y), count(*), count(*) FILTER (WHERE pred <> y) / count(*) FROM s
"""
COMPARE_MODELS_SQL = """
WITH d AS (SELECT CASE WHEN Loan_Status = 'Y' THEN 1 ELSE 0 END AS y, Credit_History, Property_Area FROM loan_applications)
SELECT 'credit' AS model, count(*) AS n, avg(CASE WHEN (CASE WHEN Credit_History = 1 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy FROM d
UNION ALL SELECT 'area', count(*), avg(CASE WHEN (CASE WHEN Property_Area = 'Semiurban' THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) FROM d
UNION ALL SELECT 'always_yes', count(*), avg(CASE WHEN y = 1 THEN 1.0 ELSE 0.0 END) FROM d
"""


def _factorize_sql(cols: list[str]) -> str:
    parts = []
    for c in cols:
        parts.append(f"""{c}_codes AS (
  SELECT v, CAST(row_number() OVER (ORDER BY first_id, v) - 1 AS INTEGER) AS code
  FROM (SELECT {c} AS v, min(Loan_ID) AS first_id FROM loan_applications WHERE {c} IS NOT NULL GROUP BY {c}))""")
    joins = " ".join(f"LEFT JOIN {c}_codes ON l.{c} = {c}_codes.v" for c in cols)
    sel = ", ".join(f"coalesce({c}_codes.code, -1) AS {c}" for c in cols)
    return "WITH " + ",\n".join(parts) + f"\nSELECT l.Loan_ID, {sel} FROM loan_applications l {joins}"


FACTORIZE_CATEGORIES_SQL = _factorize_sql(["Gender", "Married", "Dependents", "Education", "Self_Employed", "Property_Area"])
STANDARD_SCALE_SQL = "SELECT Loan_ID, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN stddev_pop({c}) OVER () = 0 THEN 0.0 "
    f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS {c}" for c in INCOMES) + " FROM loan_applications"
MINMAX_SCALE_SQL = "SELECT Loan_ID, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0 "
    f"ELSE CAST({c} - min({c}) OVER () AS DOUBLE) / (max({c}) OVER () - min({c}) OVER ()) END AS {c}"
    for c in INCOMES) + " FROM loan_applications"
SAMPLE_ROWS_SQL = """
SELECT * EXCLUDE (h) FROM (SELECT *, ('0x' || substr(md5('42:' || Loan_ID), 1, 8))::BIGINT AS h FROM loan_applications)
ORDER BY h, Loan_ID LIMIT 1000
"""
IMPUTE_MODE_SQL = "SELECT Loan_ID, " + ", ".join(
    f"coalesce({c}, (SELECT {c} FROM loan_applications WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
    for c in ["Gender", "Married", "Dependents", "Self_Employed", "Credit_History"]) + " FROM loan_applications"
VALUE_COUNTS_SQL = "SELECT Dependents, count(*) AS count FROM loan_applications WHERE Dependents IS NOT NULL GROUP BY 1"
VALUE_SHARES_SQL = """
SELECT Loan_Status, CAST((20000 * count(*) + (SELECT count(*) FROM loan_applications))
       // (2 * (SELECT count(*) FROM loan_applications)) AS DOUBLE) / 100 AS share_pct
FROM loan_applications GROUP BY Loan_Status
"""
GROUP_MEANS_SQL = "SELECT Loan_Status, " + ", ".join(f"avg({c}) AS {c}" for c in NUMERIC) + \
    " FROM loan_applications GROUP BY Loan_Status"
CROSSTAB_SQL = """
SELECT Property_Area, count(*) FILTER (WHERE Loan_Status = 'N') AS N, count(*) FILTER (WHERE Loan_Status = 'Y') AS Y
FROM loan_applications WHERE Property_Area IS NOT NULL AND Loan_Status IS NOT NULL GROUP BY Property_Area
"""
DESCRIBE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM loan_applications" for c in NUMERIC)
COLUMN_MEDIANS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(quantile_cont({c}, 0.5) AS DOUBLE) AS median FROM loan_applications" for c in NUMERIC)
COLUMN_MODES_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column, {c} AS value, count(*) AS count FROM loan_applications WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in CATEGORICAL) + ") SELECT * FROM c WHERE count = (SELECT max(count) FROM c c2 WHERE c2.column = c.column)"
_ALL = ["Loan_ID", "Gender", "Married", "Dependents", "Education", "Self_Employed", "ApplicantIncome",
        "CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History", "Property_Area", "Loan_Status"]
_FLOAT = ["CoapplicantIncome", "LoanAmount", "Loan_Amount_Term", "Credit_History"]


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FLOAT else f"({c} IS NULL)"


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {_missing_sql(c)}) AS nulls FROM loan_applications" for c in _ALL)
_TYPES = {c: ("bigint" if c == "ApplicantIncome" else "double" if c in _FLOAT else "string") for c in _ALL}
FRAME_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{_TYPES[c]}' AS data_type, count(*) FILTER (WHERE NOT {_missing_sql(c)}) AS non_null, "
    f"count(*) AS rows, {i + 1} AS position FROM loan_applications" for i, c in enumerate(_ALL))
DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(DISTINCT {c}) AS distinct FROM loan_applications" for c in _ALL)
ROWS_WITH_NULLS_SQL = "SELECT * FROM loan_applications WHERE " + " OR ".join(_missing_sql(c) for c in _ALL)
DROP_NULL_ROWS_SQL = "SELECT * FROM loan_applications WHERE NOT (" + " OR ".join(_missing_sql(c) for c in _ALL) + ")"
CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 "
    f"AND regr_syy({a}, {b}) > 0 THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END AS corr "
    f"FROM loan_applications" for a in NUMERIC for b in NUMERIC)
HISTOGRAM_SQL = """
WITH v AS (SELECT CAST(ApplicantIncome AS DOUBLE) AS x FROM loan_applications WHERE ApplicantIncome IS NOT NULL),
st AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 16)) AS INTEGER) + 1, 16) END AS bin
      FROM v, st)
SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * (hi - lo) / 16 AS lower, lo + i * (hi - lo) / 16 AS upper,
       (SELECT count(*) FROM b WHERE b.bin = i) AS count
FROM range(1, 17) r(i), st
"""
KERNEL_DENSITY_SQL = """
WITH v AS (SELECT LoanAmount AS x FROM loan_applications WHERE LoanAmount IS NOT NULL),
st AS (SELECT count(*) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 199 AS x, n, s * pow(n, -0.2) AS h FROM range(0, 200) r(j), st)
SELECT g.j, g.x, sum(exp(-0.5 * pow((g.x - v.x) / g.h, 2))) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM g, v GROUP BY g.j, g.x, g.n, g.h
"""
MUTUAL_INFORMATION_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, greatest(coalesce((
      SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
        SELECT count(*) AS nxy, sum(count(*)) OVER () AS n, sum(count(*)) OVER (PARTITION BY {a}) AS nx,
               sum(count(*)) OVER (PARTITION BY {b}) AS ny
        FROM loan_applications WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b})), 0), 0) AS mi,
      greatest(coalesce((
      SELECT sum(nxy / n * ln(nxy * n / (nx * ny))) FROM (
        SELECT count(*) AS nxy, sum(count(*)) OVER () AS n, sum(count(*)) OVER (PARTITION BY {a}) AS nx,
               sum(count(*)) OVER (PARTITION BY {b}) AS ny
        FROM loan_applications WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b})), 0), 0) > 0.1 AS strong"""
    for i, a in enumerate(CATEGORICAL) for b in CATEGORICAL[i + 1:])
