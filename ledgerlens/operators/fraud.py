"""Rule-based fraud screening, risk levels and the lending decision.

Every rule reads the postings once (repeated deliveries removed) and only the
accounts that exist. Rules that look at neighbouring postings of an account
(velocity, dormancy) work on (account, day) buckets rather than one window per
account, so an account holding a large share of all postings is spread over
many tasks; rules that need an account-wide figure (the mean debit, the first
posting per country) use an aggregate, which Spark combines map-side before
the shuffle, and join it back.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.money import MICROS_PER_DAY, MONEY, cents, div_half_up, plain_number
from ledgerlens.operators.common import as_of_lit, completed, completed_rows, month_of
from ledgerlens.plans.io import write_and_read
from ledgerlens.session import new_run_dir
from ledgerlens.sources.ledger import Ledger, with_postings

# Flag types and their severities, as stored in the flag table.
LARGE_TRANSACTION = "LARGE_TRANSACTION"
VELOCITY_FRAUD = "VELOCITY_FRAUD"
FOREIGN_TRANSACTION = "FOREIGN_TRANSACTION"
SPENDING_EXCEEDS_INCOME = "SPENDING_EXCEEDS_INCOME"
DORMANT_ACCOUNT_ACTIVITY = "DORMANT_ACCOUNT_ACTIVITY"
RULE_TYPES = [LARGE_TRANSACTION, VELOCITY_FRAUD, FOREIGN_TRANSACTION, SPENDING_EXCEEDS_INCOME,
              DORMANT_ACCOUNT_ACTIVITY]

FLAG_COLUMNS = ["flag_id", "flag_type", "transaction_id", "account_id", "customer_id", "flag_month",
                "severity", "description", "flagged_at", "is_reviewed", "is_confirmed_fraud"]

# Loan decision texts; the dash is an em dash (U+2014) with a space each side.
DECISION_FREEZE = "DECLINE — FREEZE ACCOUNT"
DECISION_HIGH_RISK = "DECLINE — HIGH RISK"
DECISION_REVIEW = "MANUAL REVIEW REQUIRED"
DECISION_POOR = "DECLINE — POOR CREDIT"
DECISION_CONDITIONAL = "CONDITIONAL APPROVAL"
DECISION_APPROVED = "APPROVED"


def _with_owner(ledger: Ledger, flagged: DataFrame, owners: bool = True) -> DataFrame:
    """Keep flags of existing accounts and add the owning customer.

    With ``owners`` false the join is left to the caller (the combined flag
    table joins all rules' rows to accounts once) and customer_id is NULL.
    """
    if not owners:
        return flagged.withColumn("customer_id", F.lit(None).cast("long"))
    return flagged.join(ledger.accounts.select("account_id", "customer_id"), "account_id")


def _large(ledger: Ledger, multiple, baseline, owners: bool = True) -> DataFrame:
    p = ledger.postings_of("account_id", "status", "txn_type", "amount").where(completed_rows()).select(
        "transaction_id", "account_id", "txn_type", cents("amount").alias("amount"))
    stats = p.where(baseline).groupBy("account_id").agg(
        F.sum("amount").alias("_sum"), F.count("amount").alias("_n"))
    debits = p.where(F.col("txn_type") == "DEBIT")
    # Keyed by text, the statistics get a shuffle of their own; only then can adaptive execution
    # split the postings of a busy account over several tasks.
    by_text = stats.select(F.col("account_id").cast("string").alias("_account"), "_sum", "_n")
    flagged = (debits.join(by_text, F.col("account_id").cast("string") == F.col("_account"))
               .where(F.col("amount") * F.col("_n") > F.col("_sum") * F.lit(multiple)))
    return _with_owner(ledger, flagged, owners).withColumn(
        "account_mean", div_half_up(F.col("_sum"), F.col("_n"), 2, precision=15))


def large_transactions(ledger: Ledger, multiple: int = 3, owners: bool = True) -> DataFrame:
    """Completed debits above ``multiple`` times the account's mean completed debit.

    The mean includes the flagged row itself; the test is exact
    (amount * n > multiple * sum).
    """
    flagged = _large(ledger, multiple, F.col("txn_type") == "DEBIT", owners)
    return flagged.select(
        "transaction_id", "account_id", "customer_id",
        F.lit(LARGE_TRANSACTION).alias("flag_type"), F.lit("HIGH").alias("severity"),
        F.col("amount").cast(MONEY).alias("amount"), F.col("account_mean").cast(MONEY).alias("account_mean"),
        F.concat(F.lit("Debit of $"), plain_number("amount"), F.lit(f" exceeds {multiple}x account avg ($"),
                 plain_number("account_mean"), F.lit(")")).alias("description"))


def large_transactions_all_activity(ledger: Ledger, multiple: int = 3) -> DataFrame:
    """Variant: the baseline mean covers every completed posting, credits included.

    Kept for comparison; the production flag table does not use it.
    """
    flagged = _large(ledger, multiple, F.lit(True))
    return flagged.select(
        "transaction_id", "account_id", "customer_id",
        F.lit(LARGE_TRANSACTION).alias("flag_type"), F.lit("HIGH").alias("severity"),
        F.col("amount").cast(MONEY).alias("amount"), F.col("account_mean").cast(MONEY).alias("account_mean"),
        F.concat(F.lit("Transaction of $"), plain_number("amount"),
                 F.lit(f" is more than {multiple}x the account average of $"),
                 plain_number("account_mean")).alias("description"))


def velocity_flags(ledger: Ledger, minutes: int = 10, min_others: int = 2,
                   bucket_seconds: int = 86_400, owners: bool = True) -> DataFrame:
    """Postings (any status) with at least ``min_others`` other completed postings
    on the account within ``minutes`` either side, inclusive.

    Each posting is placed in its (account, day) bucket; completed postings
    within the window of a bucket edge are also copied into the neighbouring
    bucket as context rows, so a centred range window inside each bucket sees
    every neighbour. Context copies are about 2*window/bucket of the rows.
    """
    w = minutes * 60 * 1_000_000
    b = bucket_seconds * 1_000_000
    rows = (ledger.postings_of("account_id", "txn_date", "status").where(F.col("txn_date").isNotNull())
            .select("transaction_id", "account_id", F.unix_micros("txn_date").alias("_t"),
                    completed().alias("_done")))
    own = F.floor(F.col("_t") / b)
    buckets = F.when(F.col("_done"), F.array_distinct(F.array(own, F.floor((F.col("_t") - w) / b),
                                                              F.floor((F.col("_t") + w) / b)))) \
        .otherwise(F.array(own))
    placed = (rows.withColumn("_own", own)
              .withColumn("_bucket", F.explode(buckets))
              .withColumn("_probe", F.col("_bucket") == F.col("_own")))
    window = (Window.partitionBy("account_id", "_bucket").orderBy("_t").rangeBetween(-w, w))
    counted = placed.withColumn("_near", F.sum(F.col("_done").cast("long")).over(window))
    nearby = F.col("_near") - F.col("_done").cast("long")
    flagged = counted.where(F.col("_probe") & (nearby >= min_others)).withColumn("nearby_completed", nearby)
    return _with_owner(ledger, flagged, owners).select(
        "transaction_id", "account_id", "customer_id",
        F.lit(VELOCITY_FRAUD).alias("flag_type"), F.lit("CRITICAL").alias("severity"),
        F.col("nearby_completed").cast("long").alias("nearby_completed"),
        F.lit(f"Multiple rapid transactions detected within {minutes} minutes").alias("description"))


def foreign_transaction_flags(ledger: Ledger, home: str = "US", owners: bool = True) -> DataFrame:
    """An account's earliest completed postings in each country other than ``home``.

    Ties at the earliest instant are all flagged; a posting without a date is
    never earlier than another, so it is flagged too. Countries compare as
    stored, so a lower-case home code counts as foreign.
    """
    cand = (ledger.postings_of("account_id", "status", "merchant_country", "txn_date")
            .where(completed_rows() & F.col("merchant_country").isNotNull()
                                  & (F.col("merchant_country") != home))
            .select("transaction_id", "account_id", "merchant_country", "txn_date"))
    firsts = (cand.where(F.col("txn_date").isNotNull()).groupBy("account_id", "merchant_country")
              .agg(F.min("txn_date").alias("txn_date")))
    dated = cand.join(firsts, ["account_id", "merchant_country", "txn_date"], "left_semi")
    flagged = dated.unionByName(cand.where(F.col("txn_date").isNull()))
    return _with_owner(ledger, flagged, owners).select(
        "transaction_id", "account_id", "customer_id",
        F.lit(FOREIGN_TRANSACTION).alias("flag_type"), F.lit("MEDIUM").alias("severity"),
        "merchant_country",
        F.concat(F.lit("Transaction from unusual country: "), F.col("merchant_country")).alias("description"))


def account_drain_flags(ledger: Ledger, ratio: Decimal | str = "1.5", owners: bool = True) -> DataFrame:
    """Account-months whose completed debits exceed ``ratio`` times completed credits (> 0)."""
    ratio = Decimal(str(ratio))
    p = ledger.postings_of("account_id", "status", "txn_date", "txn_type", "amount").where(
        completed() & F.col("txn_date").isNotNull())
    monthly = p.groupBy("account_id", month_of("txn_date").alias("flag_month")).agg(
        F.sum(F.when(F.col("txn_type") == "DEBIT", cents("amount"))).alias("_d"),
        F.sum(F.when(F.col("txn_type") == "CREDIT", cents("amount"))).alias("_c"))
    d = F.coalesce(F.col("_d"), F.lit(Decimal("0.00")))
    c = F.coalesce(F.col("_c"), F.lit(Decimal("0.00")))
    flagged = (monthly.where((c > 0) & (d > c * F.lit(ratio)))
               .select("account_id", "flag_month", d.cast(MONEY).alias("total_debits"),
                       c.cast(MONEY).alias("total_credits"))
               .withColumn("excess_pct", div_half_up(F.col("total_debits") - F.col("total_credits"),
                                                     F.col("total_credits"), 1, factor=100, precision=12)))
    return _with_owner(ledger, flagged, owners).select(
        F.lit(None).cast("long").alias("transaction_id"), "account_id", "customer_id",
        F.lit(SPENDING_EXCEEDS_INCOME).alias("flag_type"), F.lit("HIGH").alias("severity"),
        "flag_month", "total_debits", "total_credits", F.col("excess_pct").cast(DecimalType(12, 1)),
        F.concat(F.lit("Month "), F.col("flag_month"), F.lit(": Debits ($"), plain_number("total_debits"),
                 F.lit(") exceeded credits ($"), plain_number("total_credits"), F.lit(") by "),
                 plain_number("excess_pct"), F.lit("%")).alias("description"))


def dormant_account_flags(ledger: Ledger, days: int = 60, bucket_seconds: int = 86_400,
                          owners: bool = True) -> DataFrame:
    """Completed postings more than ``days`` after the account's latest strictly
    earlier completed posting.

    The latest earlier instant is found inside each (account, day) bucket with
    a running maximum; for the first instants of a bucket it is carried in
    from the previous non-empty bucket through a table of one row per
    (account, bucket).
    """
    b = bucket_seconds * 1_000_000
    rows = (ledger.postings_of("account_id", "status", "txn_date").where(completed_rows() & F.col("txn_date").isNotNull())
            .select("transaction_id", "account_id", F.unix_micros("txn_date").alias("_t"))
            .withColumn("_bucket", F.floor(F.col("_t") / b)))
    last_in_bucket = rows.groupBy("account_id", "_bucket").agg(F.max("_t").alias("_last"))
    carry = last_in_bucket.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy("account_id").orderBy("_bucket"))).drop("_last")
    earlier = Window.partitionBy("account_id", "_bucket").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    prev = F.coalesce(F.max("_t").over(earlier), F.col("_carry"))
    gaps = (rows.join(carry, ["account_id", "_bucket"]).withColumn("_gap", F.col("_t") - prev)
            .where(F.col("_gap") > F.lit(days * MICROS_PER_DAY)))
    flagged = gaps.withColumn("gap_days", div_half_up(F.col("_gap"), F.lit(MICROS_PER_DAY), 0).cast("int"))
    return _with_owner(ledger, flagged, owners).select(
        "transaction_id", "account_id", "customer_id",
        F.lit(DORMANT_ACCOUNT_ACTIVITY).alias("flag_type"), F.lit("MEDIUM").alias("severity"), "gap_days",
        F.concat(F.lit("Transaction after "), F.col("gap_days").cast("string"),
                 F.lit(" days of inactivity")).alias("description"))


def flag_id(flag_type, transaction_id, account_id, flag_month):
    """Stable text key of a flag's natural key, the same in every run."""
    return F.concat_ws("|", flag_type, F.coalesce(transaction_id.cast("string"), F.lit("")),
                       account_id.cast("string"), F.coalesce(flag_month, F.lit("")))


# Posting columns the rules and the activity factor read.
SCREEN_COLUMNS = ["transaction_id", "account_id", "txn_date", "amount", "txn_type", "status", "merchant_country"]


def screened(ledger: Ledger) -> Ledger:
    """The ledger with its postings narrowed to the screening columns, de-duplicated once
    and stored as Parquet in the shared folder, so the five rules share one dedup shuffle
    and each reads only the columns and completed rows that it needs.
    """
    if ledger.frames.get("_screened") is not None:
        return ledger
    narrow = write_and_read(ledger.postings_of(*SCREEN_COLUMNS), new_run_dir(ledger.spark, "screened"))
    out = with_postings(ledger, narrow)
    out.frames["_screened"] = True
    return out


def fraud_flags(ledger: Ledger, as_of=None) -> DataFrame:
    """All production rules as one flag table, unreviewed, flagged at ``as_of``.

    The rules' rows are combined first and joined to accounts once, for the
    existence check and the owning customer.
    """
    ledger = screened(ledger)
    return flag_table(ledger, [
        large_transactions(ledger, owners=False), velocity_flags(ledger, owners=False),
        foreign_transaction_flags(ledger, owners=False), account_drain_flags(ledger, owners=False),
        dormant_account_flags(ledger, owners=False)], as_of)


def rule_rows(found: DataFrame) -> DataFrame:
    """A rule's rows in the columns that all rules share; only account-month flags have a month."""
    month = F.col("flag_month") if "flag_month" in found.columns else F.lit(None).cast("string").alias("flag_month")
    return found.select("flag_type", "transaction_id", "account_id", "severity", "description", month)


def flag_table(ledger: Ledger, rules: list[DataFrame], as_of=None) -> DataFrame:
    """The rows of several rules as one flag table, for accounts that exist."""
    flags = reduce(DataFrame.unionByName, map(rule_rows, rules))
    return _as_flags(_with_owner(ledger, flags), as_of)


def _as_flags(found: DataFrame, as_of) -> DataFrame:
    """Rule rows with their key, in the columns of the flag table, not yet reviewed."""
    return found.select(
        flag_id(F.col("flag_type"), F.col("transaction_id"), F.col("account_id"), F.col("flag_month")).alias("flag_id"),
        "flag_type", "transaction_id", "account_id", "customer_id", "flag_month", "severity", "description",
        as_of_lit(as_of).alias("flagged_at"), F.lit(False).alias("is_reviewed"),
        F.lit(False).alias("is_confirmed_fraud"))


def large_transaction_flags(ledger: Ledger, multiple: int = 3, as_of=None) -> DataFrame:
    """The large-debit rule alone, as rows of the flag table."""
    return _as_flags(large_transactions(ledger, multiple).withColumn("flag_month", F.lit(None).cast("string")), as_of)


def summarize_flags(customers: DataFrame, flags: DataFrame) -> DataFrame:
    """Per-customer flag counts by severity, sorted distinct flag types and risk level."""
    sev = F.col("severity")
    per_customer = flags.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_flags"),
        F.count_if(sev == "CRITICAL").alias("critical_flags"),
        F.count_if(sev == "HIGH").alias("high_flags"),
        F.count_if(sev == "MEDIUM").alias("medium_flags"),
        F.count_if(sev == "LOW").alias("low_flags"),
        F.array_join(F.array_sort(F.collect_set("flag_type")), ",").alias("flag_types"))
    out = customers.select("customer_id", "full_name").join(per_customer, "customer_id", "left")
    counts = ["total_flags", "critical_flags", "high_flags", "medium_flags", "low_flags"]
    for c in counts:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("long"))
    risk = (F.when(F.col("critical_flags") > 0, "CRITICAL RISK")
            .when(F.col("high_flags") >= 2, "HIGH RISK")
            .when(F.col("high_flags") == 1, "MEDIUM RISK")
            .when(F.col("total_flags") > 0, "LOW RISK")
            .otherwise("CLEAN"))
    return out.select("customer_id", "full_name", *counts,
                      F.when(F.col("flag_types") != "", F.col("flag_types")).alias("flag_types"),
                      risk.alias("risk_level"))


def fraud_summary(ledger: Ledger, as_of=None, flags: DataFrame | None = None) -> DataFrame:
    """Every customer's flag profile and risk level (review columns are ignored)."""
    return summarize_flags(ledger.customers, flags if flags is not None else fraud_flags(ledger, as_of))


def decide(scores: DataFrame, summary: DataFrame) -> DataFrame:
    """Join scores and fraud profile per customer and take the loan decision."""
    s = summary.select("customer_id", F.col("risk_level").alias("fraud_risk_level"),
                       F.col("total_flags").alias("fraud_flags"),
                       F.col("critical_flags").alias("critical_fraud_flags"),
                       F.coalesce(F.col("flag_types"), F.lit("None")).alias("fraud_flag_types"))
    joined = scores.select("customer_id", "full_name", "credit_score", "credit_grade", "composite_score") \
        .join(s, "customer_id", "left")
    risk, score = F.col("fraud_risk_level"), F.col("credit_score")
    decision = (F.when(risk == "CRITICAL RISK", DECISION_FREEZE)
                .when((risk == "HIGH RISK") & (score < 580), DECISION_HIGH_RISK)
                .when(risk == "HIGH RISK", DECISION_REVIEW)
                .when(score < 580, DECISION_POOR)
                .when(score < 670, DECISION_CONDITIONAL)
                .otherwise(DECISION_APPROVED))
    return joined.select("customer_id", "full_name", "credit_score", "credit_grade", "composite_score",
                         "fraud_risk_level", "fraud_flags", "critical_fraud_flags", "fraud_flag_types",
                         decision.alias("loan_decision"))


def customer_risk_dashboard(ledger: Ledger, as_of=None, flags: DataFrame | None = None) -> DataFrame:
    """Credit score and grade beside fraud risk, and the resulting loan decision."""
    from ledgerlens.operators.credit import credit_scores
    if flags is None:
        ledger = screened(ledger)
    return decide(credit_scores(ledger, as_of), fraud_summary(ledger, as_of, flags))


def _natural_key(flag_type, transaction_id, account_id, flag_month):
    """Text of a flag's natural key: (type, transaction) or, for account-month flags, (type, account, month)."""
    month_flag = flag_type == SPENDING_EXCEEDS_INCOME
    return (F.when(month_flag & account_id.isNotNull() & flag_month.isNotNull(),
                   F.concat_ws("|", flag_type, account_id.cast("string"), flag_month))
            .when(~month_flag & transaction_id.isNotNull(), F.concat_ws("|", flag_type, transaction_id.cast("string"))))


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """One row per reviewed natural key: the verdict of the latest review (ties: greater review_id)."""
    keyed = reviews.select(
        _natural_key(F.col("flag_type"), F.col("transaction_id"), F.col("account_id"), F.col("flag_month")).alias("_key"),
        F.struct("reviewed_at", "review_id", (F.col("is_confirmed_fraud") == 1).alias("confirmed")).alias("_r"))
    return keyed.where(F.col("_key").isNotNull()).groupBy("_key").agg(F.max("_r").alias("_latest"))


def replace_flags(ledger: Ledger, as_of=None, flags: DataFrame | None = None) -> DataFrame:
    """The recomputed flag table with analyst review status carried over by natural key.

    Every rule's rows are replaced by its fresh rows; reviews of items no
    longer flagged drop out. Review status comes from the review table, so
    re-running on unchanged input gives the same rows.
    """
    fresh = flags if flags is not None else fraud_flags(ledger, as_of)
    keyed = fresh.withColumn("_key", _natural_key(F.col("flag_type"), F.col("transaction_id"), F.col("account_id"),
                                                  F.col("flag_month")))
    joined = keyed.drop("is_reviewed", "is_confirmed_fraud").join(latest_reviews(ledger.flag_reviews), "_key", "left")
    return joined.select(
        "flag_id", "flag_type", "transaction_id", "account_id", "customer_id", "flag_month", "severity", "description",
        "flagged_at", F.col("_latest").isNotNull().alias("is_reviewed"),
        F.coalesce(F.col("_latest.confirmed"), F.lit(False)).alias("is_confirmed_fraud"))


def flag_review_precision(ledger: Ledger, as_of=None, reviewed_flags: DataFrame | None = None) -> DataFrame:
    """Per rule: current flags, reviewed ones, confirmed ones and precision (confirmed / reviewed)."""
    f = reviewed_flags if reviewed_flags is not None else replace_flags(ledger, as_of)
    aggs = []
    for i, t in enumerate(RULE_TYPES):
        mine = F.col("flag_type") == t
        aggs += [F.count_if(mine).alias(f"_f{i}"), F.count_if(mine & F.col("is_reviewed")).alias(f"_r{i}"),
                 F.count_if(mine & F.col("is_confirmed_fraud")).alias(f"_c{i}")]
    stacked = ", ".join(f"'{t}', _f{i}, _r{i}, _c{i}" for i, t in enumerate(RULE_TYPES))
    rows = f.agg(*aggs).selectExpr(f"stack({len(RULE_TYPES)}, {stacked}) as (flag_type, flags, reviewed, confirmed)")
    return rows.select("flag_type", F.col("flags").cast("long"), F.col("reviewed").cast("long"),
                       F.col("confirmed").cast("long"),
                       div_half_up(F.col("confirmed"), F.col("reviewed"), 4, precision=6).alias("precision"))


def flag_volume_by_month(ledger: Ledger, as_of=None, flags: DataFrame | None = None) -> DataFrame:
    """Flags per rule and calendar month, with the customers they touch, to watch rule volume over time.

    A transaction flag counts in the month of its posting's txn_date (postings
    without a date fall under a NULL month); an account-month flag counts in
    its own month.
    """
    f = flags if flags is not None else fraud_flags(ledger, as_of)
    dates = ledger.postings_of("txn_date").select("transaction_id", month_of("txn_date").alias("_posted_month"))
    dated = f.join(dates, "transaction_id", "left")
    month = F.coalesce(F.col("flag_month"), F.col("_posted_month"))
    return dated.groupBy("flag_type", month.alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("flags"),
        F.count_distinct("customer_id").cast("long").alias("customers"))
