"""What an account's or card's history says about a transaction or a merchant.

* ``training_features``: each labelled transaction with what had happened on
  its account before it;
* ``card_testing``: large card payments after several small ones;
* ``common_purchase_points``: merchants where cards were used before fraud
  struck them;
* ``spending_level_shifts``: when an account's usual amount changed for good.

``txns`` has one row per transaction. A history may be as long as a tenth of
the feed, so nothing orders a whole one in one task: it is cut into slices of
time, and a slice starts from totals carried over from those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import int_div, norm, txn_date
from fraudlens.functions.decimals import MEAN_TYPE, SUM_TYPE, mean_of
from fraudlens.operators.sequence import CONTEXT, MICROS, SIGN, SLICE, running_total, time_sliced, with_departures
from fraudlens.session import scratch_dir

SECOND = 1_000_000
DAY_SECONDS = 86_400

SMALL_PAYMENT, LARGE_PAYMENT = 500, 50_000
TEST_SECONDS, LEAST_TESTS = 7 * DAY_SECONDS, 2


def training_features(txns: DataFrame, labels: DataFrame, logins: DataFrame) -> DataFrame:
    """One row per transaction with a label, with features of its account from strictly before it.

    Later rows never change a feature, so a model trained on them sees nothing that it wouldn't know in time.
    """
    events = txns.select("account_id", "transaction_id", "txn_timestamp", "amount", F.lit(False).alias("failed_login"))
    failed = logins.where("account_id is not null and not success").select(
        "account_id", F.lit(None).cast("long").alias("transaction_id"), F.col("login_time").alias("txn_timestamp"),
        F.lit(None).cast("decimal(18,2)").alias("amount"), F.lit(True).alias("failed_login"),
    )
    sliced, part = time_sliced(events.unionByName(failed), ["account_id"], "txn_timestamp", DAY_SECONDS)
    earlier = part.orderBy(MICROS).rangeBetween(Window.unboundedPreceding, -1)
    txn, own, came = ~F.col("failed_login"), ~F.col("failed_login") & ~F.col(CONTEXT), F.col(SIGN) == 1
    # What came a day and more ago counts against the day's totals, so they need no window of their own.
    of_day = lambda condition, value: F.sum(F.when(condition, value)).over(earlier)
    here = with_departures(sliced, ["account_id"], DAY_SECONDS).withColumns({
        "n": F.count_if(own & came).over(earlier), "amounts": F.count(F.when(own & came, F.col("amount"))).over(earlier),
        "sum": F.sum(F.when(own & came, F.col("amount"))).over(earlier), "last": F.max(F.when(txn & came, F.col(MICROS))).over(earlier),
        "day_count": F.coalesce(of_day(txn, F.col(SIGN)), F.lit(0)), "day_amount": of_day(txn, F.when(came, F.col("amount")).otherwise(-F.col("amount"))),
        "failed_logins_day": F.coalesce(of_day(F.col("failed_login"), F.col(SIGN)), F.lit(0)),
    }).where(own & came)
    before = Window.partitionBy("account_id").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.where(own).groupBy("account_id", SLICE).agg(
        F.count("*").alias("n"), F.count("amount").alias("amounts"), F.sum("amount").alias("sum"), F.max(MICROS).alias("last")
    ).select(
        "account_id", SLICE, F.sum("n").over(before).alias("n0"), F.sum("amounts").over(before).alias("amounts0"),
        F.sum("sum").over(before).alias("sum0"), F.max("last").over(before).alias("last0"),
    )
    country = norm("merchant_country")
    first_use = txns.where("merchant_country is not null").groupBy("account_id", country.alias("country")).agg(F.min("txn_timestamp").alias("first_use"))
    known = labels.where("is_fraud is not null").select("transaction_id", "is_fraud")
    wanted = txns.select("transaction_id", country.alias("country")).join(known, "transaction_id")
    rows = here.join(wanted, "transaction_id").join(carried, ["account_id", SLICE], "left").join(first_use, ["account_id", "country"], "left")
    zero = F.lit(0).cast("long")
    total = lambda name: F.coalesce(name, F.lit(0)) + F.coalesce(name + "0", F.lit(0))
    return rows.select(
        "transaction_id", "is_fraud", "amount", F.hour("txn_timestamp").alias("txn_hour"), total("n").cast("long").alias("prior_count"),
        mean_of(total("sum"), total("amounts")).alias("prior_avg_amount"),
        int_div(F.col(MICROS) - F.greatest("last", "last0"), SECOND).alias("seconds_since_last"), "day_count",
        F.coalesce("day_amount", zero).cast(SUM_TYPE).alias("day_amount"),
        F.coalesce(F.col("first_use") == F.col("txn_timestamp"), F.lit(False)).alias("new_country"), "failed_logins_day",
    )


def card_testing(txns: DataFrame, span_seconds: int = TEST_SECONDS, least_tests: int = LEAST_TESTS) -> DataFrame:
    """Card payments above 50,000 with at least two under 500 on the same card in the seven days before."""
    paid = txns.where(F.col("card_id").isNotNull() & norm("transaction_type").isin("debit", "payment"))
    small = (F.col("amount") >= 0) & (F.col("amount") < SMALL_PAYMENT)
    large = F.col("amount") > LARGE_PAYMENT
    narrow = paid.where(small | large).select("transaction_id", "card_id", "account_id", "amount", "txn_timestamp")
    sliced, part = time_sliced(narrow, ["card_id"], "txn_timestamp", span_seconds)
    before = part.orderBy(MICROS).rangeBetween(-span_seconds * SECOND, -1)
    tests = sliced.withColumns({
        "test_count": F.count_if(small).over(before), "first_test_at": F.min(F.when(small, F.col("txn_timestamp"))).over(before),
    })
    found = tests.where(~F.col(CONTEXT) & large & (F.col("test_count") >= least_tests))
    return found.select("transaction_id", "card_id", "account_id", "amount", "test_count", "first_test_at")


def common_purchase_points(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """Merchants where cards were used before their first confirmed fraud, with the share of such cards among all."""
    used = txns.where("card_id is not null").select("transaction_id", "card_id", "merchant_id", "txn_timestamp")
    fraud = used.join(labels.where("is_fraud").select("transaction_id").distinct(), "transaction_id", "left_semi")
    struck = fraud.groupBy("card_id").agg(F.min("txn_timestamp").alias("first_fraud"))
    visits = used.where("merchant_id is not null").groupBy("merchant_id", "card_id").agg(F.min("txn_timestamp").alias("first_use"))
    counts = visits.join(struck, "card_id", "left").groupBy("merchant_id").agg(
        F.count_if(F.col("first_use") < F.col("first_fraud")).alias("compromised_cards"), F.count("*").alias("all_cards")
    )
    return counts.where("compromised_cards > 0").withColumn("compromised_share", F.col("compromised_cards") / F.col("all_cards"))


def spending_level_shifts(txns: DataFrame) -> DataFrame:
    """The split of each account's history whose later amounts differ most in rank from the earlier ones.

    For a split, count the pairs of an earlier and a later amount that rise, less those that fall. Pairs on one
    side cancel out, so this is a running sum over time of each row's own balance: the account's rows with a
    greater amount less those with a smaller one. ``is_shift`` says whether chance hardly ever gives so much.
    """
    spark, folder = txns.sparkSession, scratch_dir(txns.sparkSession, "level-shifts")
    txns.where("amount is not null").select("account_id", "transaction_id", "txn_timestamp", "amount").write.parquet(folder)
    rows = spark.read.parquet(folder)
    amounts = rows.groupBy("account_id", "amount").agg(F.count("*").alias("same")).withColumn("band", F.floor(F.col("amount") / 100))
    up_to = running_total(amounts, ["account_id"], "band", ["amount"], "same", "up_to")
    n = rows.groupBy("account_id").agg(F.count("*").alias("n"))
    balance = up_to.join(n, "account_id").select("account_id", "amount", "n", (F.col("n") - 2 * F.col("up_to") + F.col("same")).alias("balance"))
    dated = rows.join(balance, ["account_id", "amount"]).withColumn("day", txn_date("txn_timestamp"))
    order = ["txn_timestamp", "transaction_id"]
    sums = running_total(dated, ["account_id"], "day", order, "balance", "u")
    split = sums.groupBy("account_id").agg(F.min(F.struct(-F.abs("u"), *order, "u", "n")).alias("split")).where("split.u <> 0")
    later = F.struct(*order) > F.struct(*(F.col(f"split.{c}").alias(c) for c in order))
    sides = rows.join(split, "account_id").groupBy("account_id").agg(
        F.min(F.when(later, F.struct(*order))).alias("first"), F.first("split").alias("split"),
        F.percentile(F.when(~later, F.col("amount")), 0.5).alias("before"), F.percentile(F.when(later, F.col("amount")), 0.5).alias("after"),
    )
    u, size = F.col("split.u").cast("double"), F.col("split.n").cast("double")
    return sides.select(
        "account_id", "first.transaction_id", F.col("first.txn_timestamp").alias("changed_at"), F.col("split.u").alias("rank_change"),
        F.col("before").cast(MEAN_TYPE).alias("usual_before"), F.col("after").cast(MEAN_TYPE).alias("usual_after"),
        (60 * u * u > 53 * size * size * (size + 1)).alias("is_shift"),
    )


_CURRENT = """t AS (
  SELECT * FROM txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1
)"""

FRAUD_TRAINING_FEATURES_SQL = f"""WITH {_CURRENT},
x AS (SELECT t.*, l.is_fraud FROM t JOIN transaction_labels l USING (transaction_id) WHERE l.is_fraud IS NOT NULL),
prior AS (
  SELECT x.transaction_id, count(*) AS n, sum(p.amount) AS total, count(p.amount) AS amounts, max(p.txn_timestamp) AS last,
    count(*) FILTER (p.txn_timestamp >= x.txn_timestamp - INTERVAL 1 DAY) AS day_count,
    sum(p.amount) FILTER (p.txn_timestamp >= x.txn_timestamp - INTERVAL 1 DAY) AS day_amount,
    coalesce(bool_or(lower(trim(p.merchant_country)) = lower(trim(x.merchant_country))), false) AS seen
  FROM x JOIN t p ON p.account_id = x.account_id AND p.txn_timestamp < x.txn_timestamp GROUP BY ALL
),
failed AS (
  SELECT x.transaction_id, count(*) AS n FROM x JOIN logins l ON l.account_id = x.account_id AND NOT l.success
    AND l.login_time < x.txn_timestamp AND l.login_time >= x.txn_timestamp - INTERVAL 1 DAY GROUP BY ALL
)
SELECT transaction_id, is_fraud, amount, hour(txn_timestamp)::int AS txn_hour, coalesce(p.n, 0) AS prior_count,
  -- Rounded half up in whole millionths.
  CASE WHEN amounts > 0 THEN (sign(total) * (((abs(total) * 100)::HUGEINT * 20000 + amounts) // (2 * amounts)))::DECIMAL(30,0) * 0.000001 END AS prior_avg_amount,
  date_diff('second', p.last, txn_timestamp) AS seconds_since_last, coalesce(day_count, 0) AS day_count,
  coalesce(day_amount, 0) AS day_amount, merchant_country IS NOT NULL AND NOT coalesce(seen, false) AS new_country,
  coalesce(f.n, 0) AS failed_logins_day
FROM x LEFT JOIN prior p USING (transaction_id) LEFT JOIN failed f USING (transaction_id)"""

CARD_TESTING_SQL = f"""WITH {_CURRENT},
paid AS (SELECT * FROM t WHERE card_id IS NOT NULL AND lower(trim(transaction_type)) IN ('debit', 'payment'))
SELECT l.transaction_id, l.card_id, l.account_id, l.amount, count(*) AS test_count, min(s.txn_timestamp) AS first_test_at
FROM paid l JOIN paid s ON s.card_id = l.card_id AND s.amount >= 0 AND s.amount < 500
  AND s.txn_timestamp < l.txn_timestamp AND s.txn_timestamp >= l.txn_timestamp - INTERVAL 7 DAY
WHERE l.amount > 50000 GROUP BY ALL HAVING count(*) >= 2"""

COMMON_PURCHASE_POINTS_SQL = f"""WITH {_CURRENT},
struck AS (
  SELECT card_id, min(txn_timestamp) AS first_fraud FROM t
  WHERE transaction_id IN (SELECT transaction_id FROM transaction_labels WHERE is_fraud) GROUP BY card_id
)
SELECT merchant_id, count(DISTINCT card_id) FILTER (txn_timestamp < first_fraud) AS compromised_cards,
  count(DISTINCT card_id) AS all_cards, compromised_cards / all_cards AS compromised_share
FROM t LEFT JOIN struck USING (card_id) WHERE merchant_id IS NOT NULL AND card_id IS NOT NULL
GROUP BY merchant_id HAVING compromised_cards > 0"""

SPENDING_LEVEL_SHIFTS_SQL = f"""WITH {_CURRENT},
x AS (
  SELECT account_id, transaction_id, txn_timestamp, amount, row_number() OVER (PARTITION BY account_id ORDER BY txn_timestamp, transaction_id) AS k,
    count(*) OVER (PARTITION BY account_id) AS n FROM t WHERE amount IS NOT NULL
),
b AS (SELECT x.account_id, x.k, sum(sign(y.amount - x.amount))::bigint AS b FROM x JOIN x y USING (account_id) GROUP BY ALL),
u AS (SELECT account_id, k, sum(b) OVER (PARTITION BY account_id ORDER BY k)::bigint AS u FROM b),
s AS (SELECT * FROM u WHERE u <> 0 QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY abs(u) DESC, k) = 1)
SELECT account_id, max(transaction_id) FILTER (x.k = s.k + 1) AS transaction_id, max(txn_timestamp) FILTER (x.k = s.k + 1) AS changed_at,
  u AS rank_change, (median(amount::double) FILTER (x.k <= s.k))::DECIMAL(22,6) AS usual_before,
  (median(amount::double) FILTER (x.k > s.k))::DECIMAL(22,6) AS usual_after, 60.0::double * u * u > 53.0::double * n * n * (n + 1) AS is_shift
FROM x JOIN s USING (account_id) GROUP BY account_id, u, n"""
