"""Account master jobs: search, validation and keyed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.keyed import apply_changes
from cairn.session import work_path
from cairn.sources.snapshots import KeyedTable
from cairn.sources.tables import SCHEMAS, read_table

ACCOUNT_FIELDS = ["acc_name", "acc_type", "acc_desc"]
#: Account types accepted by the entry rules: income, expense, liability, asset.
ACCOUNT_TYPES = ["I", "E", "L", "A"]
#: Field names accepted by the by-field search, with their short aliases.
FIELD_ALIASES = {
    "acc_no": "acc_no", "no": "acc_no",
    "acc_name": "acc_name", "name": "acc_name",
    "acc_type": "acc_type", "type": "acc_type",
    "acc_desc": "acc_desc", "desc": "acc_desc",
}


def _given(v: str | None) -> bool:
    return v is not None and v != ""


def find_accounts(accounts: DataFrame, acc_no: str | None, acc_name: str | None, acc_type: str | None) -> DataFrame:
    """Accounts matching the first criterion given (number, else name, else type), exactly.

    Later criteria are ignored. Raises ``ValueError`` when none is given.
    """
    for col, value in (("acc_no", acc_no), ("acc_name", acc_name), ("acc_type", acc_type)):
        if _given(value):
            return accounts.filter(F.col(col) == F.lit(value))
    raise ValueError("give an account number, name or type to search by")


def find_by_field(records: DataFrame, field: str, value: str, aliases: dict[str, str] = FIELD_ALIASES) -> DataFrame:
    """Records whose whitelisted ``field`` equals ``value`` exactly; NULL never matches."""
    if field not in aliases:
        raise ValueError(f"cannot search by {field!r}; allowed: {sorted(aliases)}")
    return records.filter(F.col(aliases[field]) == F.lit(value))


def check_accounts(accounts: DataFrame) -> DataFrame:
    """Each account with trimmed name and type, a ``valid`` flag and the list of broken rules."""
    name = F.trim(F.col("acc_name"))
    kind = F.trim(F.col("acc_type"))
    reasons = F.array_compact(
        F.array(
            F.when(F.trim(F.coalesce(F.col("acc_no"), F.lit(""))) == "", F.lit("missing_acc_no")),
            F.when(name.isNull() | (name == ""), F.lit("missing_acc_name")),
            F.when(kind.isNull() | (kind == ""), F.lit("missing_acc_type")),
            F.when((kind != "") & ~kind.isin(ACCOUNT_TYPES), F.lit("bad_acc_type")),
        )
    )
    return accounts.select(
        "acc_no", name.alias("acc_name"), kind.alias("acc_type"), "acc_desc", reasons.alias("reasons")
    ).select("acc_no", "acc_name", "acc_type", "acc_desc", (F.size("reasons") == 0).alias("valid"), "reasons")


# --- jobs ---

def search_accounts(spark: SparkSession, tables_dir: str, acc_no: str | None = "", acc_name: str | None = "Excise Duty",
                    acc_type: str | None = "A") -> DataFrame:
    """Accounts by number, else by name, else by type."""
    return find_accounts(read_table(spark, tables_dir, "accounts"), acc_no, acc_name, acc_type)


def search_accounts_by_field(spark: SparkSession, tables_dir: str, field: str = "type", value: str = "L") -> DataFrame:
    """Accounts whose whitelisted field equals a value."""
    return find_by_field(read_table(spark, tables_dir, "accounts"), field, value)


def validate_accounts(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Flag accounts that break the entry rules; valid and invalid rows are written apart."""
    checked = check_accounts(read_table(spark, tables_dir, "accounts")).checkpoint(eager=True)
    root = out or work_path(spark, "validate_accounts")
    checked.filter("valid").write.mode("errorifexists").parquet(f"{root}/valid")
    checked.filter("NOT valid").write.mode("errorifexists").parquet(f"{root}/quarantine")
    return checked


def apply_account_changes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Apply inserts, updates and deletes in time order and publish the new master snapshot."""
    accounts = read_table(spark, tables_dir, "accounts")
    changes = read_table(spark, tables_dir, "account_changes")
    master = apply_changes(accounts, changes, "acc_no", ACCOUNT_FIELDS, ["changed_at", "change_id"])
    table = KeyedTable(spark, out or work_path(spark, "account_master"), ["acc_no"], SCHEMAS["accounts"])
    version = table.publish(master)
    return spark.read.schema(SCHEMAS["accounts"]).parquet(table.version_path(version))


# --- SQL statements of the results (DuckDB), used to test the jobs ---

SEARCH_ACCOUNTS_SQL = "SELECT * FROM accounts WHERE acc_name = 'Excise Duty'"
SEARCH_ACCOUNTS_BY_FIELD_SQL = "SELECT * FROM accounts WHERE acc_type = 'L'"
VALIDATE_ACCOUNTS_SQL = """
SELECT acc_no, trim(acc_name) AS acc_name, trim(acc_type) AS acc_type, acc_desc,
       len(r) = 0 AS valid, r AS reasons
FROM (
  SELECT *, list_filter([
      CASE WHEN trim(coalesce(acc_no, '')) = '' THEN 'missing_acc_no' END,
      CASE WHEN acc_name IS NULL OR trim(acc_name) = '' THEN 'missing_acc_name' END,
      CASE WHEN acc_type IS NULL OR trim(acc_type) = '' THEN 'missing_acc_type' END,
      CASE WHEN trim(acc_type) <> '' AND trim(acc_type) NOT IN ('I', 'E', 'L', 'A') THEN 'bad_acc_type' END
    ], lambda x: x IS NOT NULL) AS r
  FROM accounts)
"""
