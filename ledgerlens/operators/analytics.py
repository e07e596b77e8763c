"""Customer and cash-flow analytics: spending ratios, overspending, wealth,
delinquency, category trends, monthly trends, savings projections and segments.

Postings are first reduced per (account, month) or per account, which Spark
combines map-side, and only those small frames are joined to accounts and
customers. Global ranks use the range-partitioned rank of
``ledgerlens.functions.ranking`` instead of a single-partition window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerlens.functions.money import (BIG_MONEY, MICROS_PER_DAY, MONEY, cents, div_half_up, dollars,
                                        idiv)
from ledgerlens.functions.ranking import rank_desc
from ledgerlens.operators.common import as_of_lit, completed, completed_rows, month_of
from ledgerlens.sources.ledger import Ledger

ZERO = Decimal("0.00")


def _is(col: str, value: str):
    return F.col(col) == value


def _money_sum(cond):
    return F.sum(F.when(cond, cents("amount")))


def _account_month_flows(ledger: Ledger, dated_only: bool = True) -> DataFrame:
    """Completed credits, debits and counts per (account, month)."""
    p = ledger.postings_of("account_id", "status", "txn_date", "txn_type", "amount")
    p = p.where(F.col("txn_date").isNotNull()) if dated_only else p
    done = completed()
    return p.groupBy("account_id", month_of("txn_date").alias("month")).agg(
        _money_sum(done & _is("txn_type", "CREDIT")).alias("_credits"),
        _money_sum(done & _is("txn_type", "DEBIT")).alias("_debits"),
        F.count_if(done).alias("_done"),
        F.count_if(done & _is("txn_type", "CREDIT")).alias("_credit_rows"))


def _customer_month_flows(ledger: Ledger) -> DataFrame:
    """Per existing customer and month with any dated posting: completed flows."""
    per_account = _account_month_flows(ledger)
    owners = ledger.accounts.select("account_id", "customer_id")
    return (per_account.join(owners, "account_id").groupBy("customer_id", "month").agg(
        F.coalesce(F.sum("_credits"), F.lit(ZERO)).alias("income"),
        F.coalesce(F.sum("_debits"), F.lit(ZERO)).alias("expenses"),
        F.sum("_done").alias("txn_count"),
        F.sum("_credit_rows").alias("_credit_rows"))
        .join(ledger.customers.select("customer_id", "full_name"), "customer_id"))


def expense_ratio_ranking(ledger: Ledger) -> DataFrame:
    """Completed debits as a share of completed credits per customer, highest spender ranked 1.

    Ranked on the unrounded ratio; customers without income share the last rank.
    """
    p = ledger.postings_of("account_id", "status", "txn_type", "amount").where(completed_rows())
    per_account = p.groupBy("account_id").agg(
        _money_sum(_is("txn_type", "DEBIT")).alias("_d"), _money_sum(_is("txn_type", "CREDIT")).alias("_c"))
    per_customer = (per_account.join(ledger.accounts.select("account_id", "customer_id"), "account_id")
                    .groupBy("customer_id").agg(F.sum("_d").alias("_d"), F.sum("_c").alias("_c"))
                    .join(ledger.customers.select("customer_id", "full_name"), "customer_id"))
    expenses = F.coalesce(F.col("_d"), F.lit(ZERO)).cast(MONEY)
    income = F.coalesce(F.col("_c"), F.lit(ZERO)).cast(MONEY)
    shaped = per_customer.select(
        "customer_id", "full_name", expenses.alias("total_expenses"), income.alias("total_income"))
    shaped = shaped.withColumn(
        "_ratio", F.when(F.col("total_income") != 0,
                         F.col("total_expenses").cast(DecimalType(38, 20)) / F.col("total_income")))
    ranked = rank_desc(shaped, "_ratio", "rank_highest_spender")
    return ranked.select(
        "customer_id", "full_name", "total_expenses", "total_income",
        div_half_up(F.col("total_expenses"), F.col("total_income"), 2, factor=100, precision=12)
        .alias("expense_ratio_pct"),
        "rank_highest_spender")


def overspend_months(ledger: Ledger) -> DataFrame:
    """Customer-months whose completed spending exceeded completed income."""
    flows = _customer_month_flows(ledger).where(F.col("expenses") > F.col("income"))
    return flows.select(
        "customer_id", "full_name", "month", F.col("income").cast(MONEY).alias("income"),
        F.col("expenses").cast(MONEY).alias("expenses"),
        (F.col("expenses") - F.col("income")).cast(MONEY).alias("overspend_amount"))


def balance_sheets(ledger: Ledger) -> DataFrame:
    """Assets, liabilities and net worth per existing customer with an account."""
    bal = F.coalesce(cents("balance"), F.lit(ZERO))
    per_customer = (ledger.accounts.groupBy("customer_id").agg(
        F.sum(F.when(bal > 0, bal).otherwise(F.lit(ZERO))).alias("_assets"),
        F.sum(F.when(bal < 0, bal).otherwise(F.lit(ZERO))).alias("_debts"))
        .join(ledger.customers.select("customer_id", "full_name"), "customer_id"))
    return per_customer.select(
        "customer_id", "full_name", F.col("_assets").cast(MONEY).alias("total_assets"),
        F.abs(F.col("_debts")).cast(MONEY).alias("total_liabilities"),
        (F.col("_assets") + F.col("_debts")).cast(MONEY).alias("net_worth"))


def net_worth_ranking(ledger: Ledger) -> DataFrame:
    """Balance sheet per customer, ranked richest first, with a display form of net worth."""
    ranked = rank_desc(balance_sheets(ledger), "net_worth", "wealth_rank")
    return ranked.select("customer_id", "full_name", "total_assets", "total_liabilities", "net_worth",
                         "wealth_rank", dollars("net_worth").alias("net_worth_display"))


def approx_net_worth_percentiles(ledger: Ledger, percentiles=(1, 5, 10, 25, 50, 75, 90, 95, 99),
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate net-worth percentiles from mergeable sketches; no global sort.

    Rank error is at most N / accuracy.
    """
    sheets = balance_sheets(ledger)
    fractions = [p / 100 for p in percentiles]
    approx = sheets.agg(F.percentile_approx("net_worth", fractions, accuracy).alias("_q"))
    return approx.select(F.posexplode("_q").alias("_i", "net_worth")).select(
        F.element_at(F.array(*[F.lit(p) for p in percentiles]), F.col("_i") + 1).cast("int").alias("percentile"),
        F.col("net_worth").cast(MONEY).alias("net_worth"))


def loan_delinquency(ledger: Ledger, full_name: str | None = None) -> DataFrame:
    """Per borrower: instalments, problematic ones and their share, worst lateness, amount unpaid."""
    lp = ledger.loan_payments
    problem = F.col("status").isin("OVERDUE", "PARTIAL") | (F.col("days_late") > 0)
    unpaid = F.when(F.col("amount_paid").isNotNull(), cents("amount_due") - cents("amount_paid"))
    per_account = lp.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(problem).alias("_bad"), F.max("days_late").alias("_worst"),
        F.sum(unpaid).alias("_unpaid"))
    customers = ledger.customers.select("customer_id", "full_name")
    if full_name is not None:
        customers = customers.where(F.col("full_name") == full_name)
    per_customer = (per_account.join(ledger.accounts.select("account_id", "customer_id"), "account_id")
                    .groupBy("customer_id").agg(F.sum("_n").alias("_n"), F.sum("_bad").alias("_bad"),
                                                F.max("_worst").alias("_worst"), F.sum("_unpaid").alias("_unpaid"))
                    .join(customers, "customer_id"))
    return per_customer.select(
        "customer_id", "full_name", F.col("_n").cast("long").alias("total_loan_payments"),
        F.col("_bad").cast("long").alias("problematic_payments"),
        div_half_up(F.col("_bad"), F.col("_n"), 1, factor=100, precision=5).alias("pct_problematic"),
        F.col("_worst").cast("int").alias("worst_late_days"),
        F.col("_unpaid").cast(MONEY).alias("total_unpaid"))


def category_month_spend(ledger: Ledger) -> DataFrame:
    """Completed debits per EXPENSE category name and month."""
    cats = F.broadcast(ledger.categories.where(F.col("category_type") == "EXPENSE")
                       .select("category_id", "category_name"))
    p = ledger.postings_of("category_id", "status", "txn_type", "txn_date", "amount").where(
        completed() & _is("txn_type", "DEBIT") & F.col("txn_date").isNotNull())
    per_cat = p.groupBy("category_id", month_of("txn_date").alias("month")).agg(F.sum(cents("amount")).alias("_s"))
    return per_cat.join(cats, "category_id").groupBy("category_name", "month").agg(
        F.sum("_s").cast(MONEY).alias("spent_amount"))


def category_growth(ledger: Ledger) -> DataFrame:
    """Monthly spend per expense category and growth over the category's previous month with spending."""
    spend = category_month_spend(ledger)
    prev = F.lag("spent_amount").over(Window.partitionBy("category_name").orderBy("month"))
    with_prev = spend.withColumn("_prev", prev)
    growth = div_half_up(F.col("spent_amount") - F.col("_prev"), F.col("_prev"), 1, factor=100, precision=12)
    return with_prev.select(
        "category_name", "month", "spent_amount", dollars("spent_amount").alias("spent"),
        F.coalesce(dollars("_prev"), F.lit("$0.00")).alias("prev_month"),
        F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit("N/A (first month)"))
        .otherwise(F.concat(growth.cast("string"), F.lit("%"))).alias("mom_growth"))


def monthly_trends(ledger: Ledger) -> DataFrame:
    """Per customer and month with any dated posting: flows, net savings, change and savings rate."""
    flows = _customer_month_flows(ledger)
    net = F.col("income") - F.col("expenses")
    shaped = flows.select("customer_id", "full_name", "month", F.col("income").cast(MONEY).alias("income"),
                          F.col("expenses").cast(MONEY).alias("expenses"), net.cast(MONEY).alias("net_savings"),
                          F.col("txn_count").cast("long").alias("txn_count"))
    prev = F.lag("net_savings").over(Window.partitionBy("customer_id").orderBy("month"))
    rate = F.when(F.col("income") > 0, div_half_up(F.col("net_savings"), F.col("income"), 1, factor=100,
                                                    precision=12)).otherwise(F.lit(Decimal("0.0")))
    return shaped.select("customer_id", "full_name", "month", "income", "expenses", "net_savings", "txn_count",
                         (F.col("net_savings") - prev).cast(MONEY).alias("savings_mom_change"),
                         rate.cast(DecimalType(12, 1)).alias("savings_rate_pct"))


def portfolio_cash_flow(ledger: Ledger) -> DataFrame:
    """Bank-wide completed income and expenses per calendar month."""
    p = ledger.postings_of("status", "txn_date", "txn_type", "amount").where(completed_rows() & F.col("txn_date").isNotNull())
    return p.groupBy(month_of("txn_date").alias("month")).agg(
        F.coalesce(_money_sum(_is("txn_type", "CREDIT")), F.lit(ZERO)).cast(BIG_MONEY).alias("income"),
        F.coalesce(_money_sum(_is("txn_type", "DEBIT")), F.lit(ZERO)).cast(BIG_MONEY).alias("expenses"))


def savings_projections(ledger: Ledger, annual_rate_pct: float = 3.5, months: int = 12) -> DataFrame:
    """Monthly compound-interest projection of active savings accounts with a positive balance."""
    acc = ledger.accounts.where(_is("account_type", "SAVINGS") & (F.col("is_active") == 1) & (F.col("balance") > 0))
    owned = acc.join(ledger.customers.select("customer_id", "full_name"), "customer_id")
    base = owned.select("customer_id", "full_name", "account_id", "account_number",
                        cents("balance").alias("principal"))
    n = F.explode(F.sequence(F.lit(1), F.lit(months))).alias("month_number")
    projected = base.select("*", n)
    growth = F.pow(F.lit(1.0) + F.lit(float(annual_rate_pct)) / F.lit(1200.0), F.col("month_number").cast("double"))
    raw = F.col("principal").cast("double") * growth
    return projected.select(
        "customer_id", "full_name", "account_id", "account_number", "principal",
        F.lit(float(annual_rate_pct)).alias("annual_rate_pct"), F.col("month_number").cast("int"),
        F.round(raw, 2).alias("projected_balance"),
        F.round(raw - F.col("principal").cast("double"), 2).alias("interest_earned"))


def _segment_inputs(ledger: Ledger, as_of=None) -> DataFrame:
    """Per existing customer with accounts: assets, completed-posting totals and monthly income."""
    done = ledger.postings_of("account_id", "status", "txn_type", "amount", "txn_date").where(completed_rows())
    per_account = done.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), _money_sum(_is("txn_type", "CREDIT")).alias("_c"),
        _money_sum(_is("txn_type", "DEBIT")).alias("_d"), F.max("txn_date").alias("_last"))
    bal = F.coalesce(cents("balance"), F.lit(ZERO))
    acc = ledger.accounts.select("account_id", "customer_id", F.when(bal > 0, bal).otherwise(F.lit(ZERO)).alias("_pos"))
    per_customer = acc.join(per_account, "account_id", "left").groupBy("customer_id").agg(
        F.sum("_pos").alias("_assets"),
        F.sum(F.col("_pos") * F.greatest(F.coalesce(F.col("_n"), F.lit(0)), F.lit(1))).alias("_weighted_assets"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("_c"), F.lit(ZERO)).alias("_c"), F.coalesce(F.sum("_d"), F.lit(ZERO)).alias("_d"),
        F.max("_last").alias("_last"))
    credit_months = (done.where(_is("txn_type", "CREDIT") & F.col("txn_date").isNotNull())
                     .groupBy("account_id", month_of("txn_date").alias("_m")).agg(F.sum(cents("amount")).alias("_mc"))
                     .join(ledger.accounts.select("account_id", "customer_id"), "account_id")
                     .groupBy("customer_id", "_m").agg(F.sum("_mc").alias("_mc"))
                     .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_months"), F.sum("_mc").alias("_income")))
    joined = (per_customer.join(ledger.customers.select("customer_id", "full_name"), "customer_id")
              .join(credit_months, "customer_id", "left"))
    idle_micros = F.unix_micros(as_of_lit(as_of)) - F.unix_micros(F.col("_last"))
    rate = div_half_up(F.col("_c") - F.col("_d"), F.col("_c"), 1, factor=100, precision=12)
    return joined.select(
        "customer_id", "full_name", "_assets", "_weighted_assets", "_n",
        F.greatest(F.coalesce(F.col("_months"), F.lit(0)), F.lit(1)).alias("_m"),
        F.coalesce(div_half_up(F.col("_income"), F.col("_months"), 2, precision=15), F.lit(ZERO))
        .alias("avg_monthly_income"),
        idiv(idle_micros, F.lit(MICROS_PER_DAY)).cast("int").alias("days_since_last_txn"),
        rate.alias("_rate"))


def _segmented(frame: DataFrame, assets_col: str) -> DataFrame:
    idle, assets, rate = F.col("days_since_last_txn"), F.col(assets_col), F.col("_rate")
    rules = [
        (idle > 90, "CHURNED", "Send re-engagement offer"),
        ((assets > 50000) & (rate > 50), "HIGH VALUE", "Offer premium investment products"),
        (rate > 60, "GROWING", "Offer high-yield savings account"),
        (rate.between(20, 60), "STABLE", "Standard engagement"),
        (rate < 20, "AT RISK", "Send budgeting tips + financial advisor"),
        (rate.isNull() & (assets < 1000), "AT RISK", "Standard engagement"),
    ]
    segment = action = None
    for cond, seg, act in rules:
        segment = F.when(cond, seg) if segment is None else segment.when(cond, seg)
        action = F.when(cond, act) if action is None else action.when(cond, act)
    return frame.withColumn("segment", segment.otherwise("STABLE")) \
        .withColumn("recommended_action", action.otherwise("Standard engagement"))


def customer_segments(ledger: Ledger, as_of=None) -> DataFrame:
    """Segment and recommended action per customer, from true asset and posting totals."""
    base = _segment_inputs(ledger, as_of).withColumn("total_assets", F.col("_assets").cast(MONEY))
    out = _segmented(base, "total_assets")
    return out.select("customer_id", "full_name", "total_assets", "avg_monthly_income", "days_since_last_txn",
                      F.col("_n").cast("long").alias("total_txns"),
                      F.coalesce(F.col("_rate"), F.lit(Decimal("0.0"))).cast(DecimalType(12, 1)).alias("savings_rate_pct"),
                      "segment", "recommended_action")


def customer_segments_weighted(ledger: Ledger, as_of=None) -> DataFrame:
    """Segments from the legacy report's join-inflated totals, in closed form.

    With M = max(1, months with a completed credit) and n_a the completed
    postings of account a: assets = M * sum(max(balance_a, 0) * max(1, n_a)),
    postings = M * sum(n_a). Nothing is exploded to get there.
    """
    base = _segment_inputs(ledger, as_of).withColumn(
        "total_assets", (F.col("_weighted_assets") * F.col("_m")).cast(DecimalType(18, 2)))
    out = _segmented(base, "total_assets")
    return out.select("customer_id", "full_name", "total_assets", "avg_monthly_income", "days_since_last_txn",
                      (F.col("_n") * F.col("_m")).cast("long").alias("total_txns"),
                      F.coalesce(F.col("_rate"), F.lit(Decimal("0.0"))).cast(DecimalType(12, 1)).alias("savings_rate_pct"),
                      "segment", "recommended_action")
