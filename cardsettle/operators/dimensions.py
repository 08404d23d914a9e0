"""Terminals and merchants: key checks, attribution of transactions, and bank details.

A transaction belongs to the merchant that owns its terminal. With no key constraint in
the source tables, a repeated terminal or merchant id would multiply a payment, so every
join below goes through a frame that is proven unique or the job fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsettle.functions.checks import fail_if
from cardsettle.functions.text import valid_account, valid_bsb

TITLE_WIDTH = 32


def title_of(last_name: Column) -> Column:
    """The account title: the first 32 characters (code points) of the name, as stored."""
    return F.substring(last_name, 1, TITLE_WIDTH)


def normalised_type(terminal_type: Column) -> Column:
    """Terminal type compared without surrounding blanks or case."""
    return F.upper(F.trim(terminal_type))


def dimension_key_check(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Ids that occur more than once in ``terminals`` or ``merchants``; empty means safe to settle."""
    t = terminals.groupBy(F.col("terminal_id").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
    m = merchants.groupBy(F.col("merchant_id").alias("id")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (
        t.filter(F.col("n_rows") > 1).select(F.lit("terminals").alias("table_name"), "id", "n_rows")
        .unionByName(m.filter(F.col("n_rows") > 1).select(F.lit("merchants").alias("table_name"), "id", "n_rows"))
    )


def unique_terminals(terminals: DataFrame) -> DataFrame:
    """``terminal_id → merchant_id, terminal_type``, failing the job on a repeated terminal id."""
    agg = terminals.groupBy("terminal_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("merchant_id").alias("merchant_id"), F.first("terminal_type").alias("terminal_type")
    )
    agg = fail_if(agg, F.col("_n") > 1, F.concat(F.lit("repeated terminal_id "), F.col("terminal_id").cast("string")))
    return agg.drop("_n")


def unique_merchants(merchants: DataFrame) -> DataFrame:
    """``merchant_id → title, bsb, account``, failing the job on a repeated merchant id."""
    agg = merchants.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.first("last_name").alias("last_name"),
        F.first("bsb").alias("bsb"),
        F.first("account").alias("account"),
    )
    agg = fail_if(agg, F.col("_n") > 1, F.concat(F.lit("repeated merchant_id "), F.col("merchant_id").cast("string")))
    return agg.select("merchant_id", title_of(F.col("last_name")).alias("title"), "bsb", "account")


def owners(terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """``terminal_id → merchant_id, title, bsb, account`` for terminals owned by a known merchant."""
    return unique_terminals(terminals).select("terminal_id", "merchant_id").join(unique_merchants(merchants), "merchant_id")


def attribute_merchants(txns: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transactions joined to the merchant owning their terminal; unmatched rows drop out.

    The owner table has one row per terminal, so Spark broadcasts it while it is small
    and falls back to a sort-merge join (with adaptive skew splitting) when it is not.
    """
    cols = [c for c in txns.columns if c not in ("merchant_id", "title", "bsb", "account")]
    return txns.select(*cols).join(owners(terminals, merchants), "terminal_id").select(*cols, "merchant_id", "title", "bsb", "account")


def unmatched_transactions(txns: DataFrame, terminals: DataFrame, merchants: DataFrame) -> DataFrame:
    """Transactions the settlement join leaves unpaid, with ``unknown_terminal`` or ``unknown_merchant``."""
    t = unique_terminals(terminals).select("terminal_id", F.col("merchant_id").alias("_owner"), F.lit(True).alias("_t"))
    m = unique_merchants(merchants).select(F.col("merchant_id").alias("_owner"), F.lit(True).alias("_m"))
    rows = txns.join(t, "terminal_id", "left").join(m, "_owner", "left")
    reason = F.when(F.col("_t").isNull(), F.lit("unknown_terminal")).when(F.col("_m").isNull(), F.lit("unknown_merchant"))
    out = rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return out.select(*[c for c in txns.columns], "reason")


def merchants_missing_bank_details(merchants: DataFrame, terminals: DataFrame) -> DataFrame:
    """Merchants whose branch code or account cannot be written to the bank file."""
    owning = terminals.filter(F.col("merchant_id").isNotNull()).select("merchant_id").distinct().withColumn("owns_terminal", F.lit(True))
    problems = F.array(
        F.when(F.col("bsb").isNull() | (F.col("bsb") == ""), F.lit("missing_bsb")).when(~valid_bsb(F.col("bsb")), F.lit("bad_bsb")),
        F.when(F.col("account").isNull() | (F.col("account") == ""), F.lit("missing_account")).when(
            ~valid_account(F.col("account")), F.lit("bad_account")
        ),
    )
    flagged = merchants.select("merchant_id", F.explode(problems).alias("problem")).filter(F.col("problem").isNotNull())
    return flagged.join(owning, "merchant_id", "left").select(
        "merchant_id", "problem", F.coalesce(F.col("owns_terminal"), F.lit(False)).alias("owns_terminal")
    )


def title_truncations(merchants: DataFrame) -> DataFrame:
    """Merchants whose name is cut to fit the 32-character account title."""
    n = F.char_length("last_name")
    return merchants.filter(n > TITLE_WIDTH).select(
        "merchant_id", "last_name", title_of(F.col("last_name")).alias("title"), (n - TITLE_WIDTH).cast("int").alias("cut_chars")
    )


# Reference SQL (DuckDB) for the dimension queries; business date 2024-02-15.
ATTRIBUTED_CTE = """
attributed AS (
  SELECT fd.*, m.merchant_id, substr(m.last_name, 1, 32) AS title, m.bsb, m.account
  FROM first_days fd
  JOIN terminals t ON fd.terminal_id = t.terminal_id
  JOIN merchants m ON t.merchant_id = m.merchant_id)"""

DIMENSION_KEY_CHECK_SQL = """
SELECT 'terminals' AS table_name, terminal_id AS id, count(*) AS n_rows FROM terminals
GROUP BY terminal_id HAVING count(*) > 1
UNION ALL
SELECT 'merchants', merchant_id, count(*) FROM merchants GROUP BY merchant_id HAVING count(*) > 1"""

MERCHANTS_MISSING_BANK_DETAILS_SQL = """
WITH problems AS (
  SELECT merchant_id,
         CASE WHEN bsb IS NULL OR bsb = '' THEN 'missing_bsb'
              WHEN NOT regexp_full_match(bsb, '[0-9]{6}') THEN 'bad_bsb' END AS p1,
         CASE WHEN account IS NULL OR account = '' THEN 'missing_account'
              WHEN NOT regexp_full_match(account, '[0-9]{1,10}') THEN 'bad_account' END AS p2
  FROM merchants),
flat AS (
  SELECT merchant_id, p1 AS problem FROM problems WHERE p1 IS NOT NULL
  UNION ALL SELECT merchant_id, p2 FROM problems WHERE p2 IS NOT NULL)
SELECT merchant_id, problem,
       merchant_id IN (SELECT merchant_id FROM terminals WHERE merchant_id IS NOT NULL) AS owns_terminal
FROM flat"""

TITLE_TRUNCATIONS_SQL = """
SELECT merchant_id, last_name, substr(last_name, 1, 32) AS title, CAST(length(last_name) - 32 AS INTEGER) AS cut_chars
FROM merchants WHERE length(last_name) > 32"""


def _attribute_sql() -> str:
    from cardsettle.operators.feed import FEED_COLUMNS_SQL, FIRST_VERSIONS_CTES

    return f"""
WITH {FIRST_VERSIONS_CTES}, {ATTRIBUTED_CTE}
SELECT {FEED_COLUMNS_SQL}, merchant_id, title, bsb, account FROM attributed"""


def _unmatched_sql() -> str:
    from cardsettle.operators.feed import FEED_COLUMNS_SQL, FIRST_VERSIONS_CTES

    return f"""
WITH {FIRST_VERSIONS_CTES}
SELECT {FEED_COLUMNS_SQL},
       CASE WHEN fd.terminal_id IS NULL OR fd.terminal_id NOT IN (SELECT terminal_id FROM terminals)
            THEN 'unknown_terminal' ELSE 'unknown_merchant' END AS reason
FROM first_days fd
WHERE fd.download_day <= DATE '2024-02-15'
  AND fd.txn_nr NOT IN (
    SELECT f.txn_nr FROM first_days f JOIN terminals t ON f.terminal_id = t.terminal_id
    JOIN merchants m ON t.merchant_id = m.merchant_id)"""


ATTRIBUTE_MERCHANTS_SQL = _attribute_sql()
UNMATCHED_TRANSACTIONS_SQL = _unmatched_sql()
