"""Declared schemas of the input tables and a reader that applies them.

Jobs never infer schemas: every table is read with the types below, so a
changed upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cairn.session import table_path


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "array<float>": T.ArrayType(T.FloatType()),
    "array<int>": T.ArrayType(T.IntegerType()),
}


def _schema(fields: str) -> T.StructType:
    """A struct from ``"name type, name type, ..."`` over the few types the tables use."""
    out = []
    for field in fields.split(", "):
        name, kind = field.split(" ")
        out.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(out)


SCHEMAS: dict[str, T.StructType] = {
    # Ball-by-ball facts: one row per delivery.
    "deliveries": _schema(
        "id bigint, innings int, overs int, ballnumber int, batter string, bowler string, "
        "non_striker string, extra_type string, batsman_run int, extras_run int, total_run int, "
        "non_boundary int, iswicketdelivery int, player_out string, kind string, "
        "fielders_involved string, battingteam string"
    ),
    # One row per match; dates are dd-MM-yyyy text.
    "matches": _schema(
        "id bigint, city string, date string, season string, matchnumber string, team1 string, "
        "team2 string, venue string, tosswinner string, tossdecision string, superover string, "
        "winningteam string, wonby string, margin int, method string, player_of_match string, "
        "team1players string, team2players string, umpire1 string, umpire2 string"
    ),
    # Sales file feed with numeric amounts.
    "sale_feed": _schema(
        "trnrefid string, code string, tdate string, trn_amount double, vat double, excise_duty double"
    ),
    # Second sales feed with amounts as text.
    "sale_feed_avro": _schema(
        "no bigint, tran_ref_id string, transaction_dt string, transaction_desc string, "
        "amt string, gst string, custom_duty string"
    ),
    # Sale messages as taken from a queue.
    "sale_messages": _schema("message_id string, sent_ts timestamp, body string"),
    # Chart of accounts.
    "accounts": _schema("acc_no string, acc_name string, acc_type string, acc_desc string"),
    # Requested changes to the chart of accounts.
    "account_changes": _schema(
        "change_id bigint, changed_at timestamp, op string, acc_no string, acc_name string, "
        "acc_type string, acc_desc string"
    ),
    # Raw restaurant search responses, one JSON document per file.
    "restaurant_pages": _schema("file_name string, fetched_at timestamp, body string"),
    "countries": _schema("country_code int, country string"),
    # Audit lines of the restaurant load.
    "run_log": _schema(
        "jobid string, job_step string, sparksubmit_cmd string, job_starttime string, "
        "job_endtime string, job_status string"
    ),
    "loan_applications": _schema(
        "Loan_ID string, Gender string, Married string, Dependents string, Education string, "
        "Self_Employed string, ApplicantIncome bigint, CoapplicantIncome double, LoanAmount double, "
        "Loan_Amount_Term double, Credit_History double, Property_Area string, Loan_Status string"
    ),
    "tweets": _schema("id bigint, label int, tweet string"),
    "embeddings": _schema("vec_id bigint, embedding array<float>, label int"),
    "conversations": _schema("conv_id bigint, turn bigint, role string, text string"),
    "documents": _schema("doc_id bigint, text string, lang string, source string, n_chars bigint"),
    # Text boxes recognised on scanned papers, one row per box.
    "scan_boxes": _schema("scan_id bigint, page int, box int, corners array<int>, text string, confidence double"),
    "part": _schema(
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double"
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
