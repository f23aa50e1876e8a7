"""Following money through transfers, from account to account.

* ``money_trail``: every account that money from confirmed fraud could have
  reached, and when;
* ``round_trips``: transfers whose money can be back with its sender within a
  month, with a chain of transfers that brings it back;
* ``fraud_proximity``: how closely transfers tie each account to the accounts
  with confirmed fraud.

All three repeat one join of a frontier with the transfers until nothing
changes. The frontier holds only what the last round improved, and only
transfers that this improvement opens are looked at again. Each round is
written to the checkpoint folder, so a lost executor costs one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import norm
from fraudlens.session import scratch_dir

#: How long money may be under way to count as returned.
RETURN_DAYS = 30

#: Chance that a walker goes back to a source instead of following a link.
RESTART = 0.15


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def successful(transfers: DataFrame) -> DataFrame:
    """Successful transfers between two accounts, each once."""
    return transfers.where((norm("status") == "success") & (F.col("from_account") != F.col("to_account"))).dropDuplicates(["transfer_id"])


def fraud_sources(txns: DataFrame, labels: DataFrame) -> DataFrame:
    """(account_id, at): accounts with confirmed fraud and the time of their first."""
    fraud = labels.where("is_fraud").select("transaction_id").distinct()
    found = txns.select("transaction_id", "account_id", "txn_timestamp").join(fraud, "transaction_id")
    return found.groupBy("account_id").agg(F.min("txn_timestamp").alias("at"))


def money_trail(txns: DataFrame, labels: DataFrame, transfers: DataFrame) -> DataFrame:
    """(account_id, reached_at, is_source) for every account that money from fraud could have reached.

    Money is at a source from its first confirmed fraud on. A transfer carries it on if its sender was
    reached at or before it. ``txns`` has one row per transaction.
    """
    spark, folder = txns.sparkSession, scratch_dir(txns.sparkSession, "money-trail")
    moves = successful(transfers).select("from_account", "to_account", F.col("transfer_timestamp").alias("moved")).distinct()
    moves = _store(moves, f"{folder}/moves")
    first = fraud_sources(txns, labels).select("account_id", "at", F.lit(None).cast("timestamp_ntz").alias("before"), F.lit(True).alias("is_source"))
    fresh = _store(first, f"{folder}/reached/0")
    for step in count(1):
        # What was sent after an account's earlier arrival time has been followed before.
        opened = (F.col("moved") >= F.col("at")) & (F.col("before").isNull() | (F.col("moved") < F.col("before")))
        arrivals = moves.join(fresh, (F.col("from_account") == F.col("account_id")) & opened).groupBy("to_account").agg(F.min("moved").alias("at"))
        reached = spark.read.schema(fresh.schema).parquet(f"{folder}/reached/*")
        known = reached.groupBy("account_id").agg(F.min("at").alias("before"))
        better = arrivals.withColumnRenamed("to_account", "account_id").join(known, "account_id", "left").where("before is null or at < before")
        fresh = _store(better.select("account_id", "at", "before", F.lit(False).alias("is_source")), f"{folder}/reached/{step}")
        if fresh.isEmpty():
            return reached.groupBy("account_id").agg(F.min("at").alias("reached_at"), F.max("is_source").alias("is_source"))


def round_trips(transfers: DataFrame, within_days: int = RETURN_DAYS) -> DataFrame:
    """(transfer_id, account_id, left_at, returned_at, chain) for transfers whose money can be back with its sender in time.

    ``returned_at`` is the earliest time it can be back, and ``chain`` the transfers of one way to be back then,
    this transfer first. A way passes no account twice. The search keeps the earliest arrival of each transfer's
    money at each account; money is followed only to accounts that send some later.
    """
    spark, folder = transfers.sparkSession, scratch_dir(transfers.sparkSession, "round-trips")
    named = successful(transfers).select("transfer_id", F.col("from_account").alias("sender"), F.col("to_account").alias("receiver"), F.col("transfer_timestamp").alias("moved"))
    moves = _store(named, f"{folder}/moves")
    last = moves.groupBy(F.col("sender").alias("receiver")).agg(F.max("moved").alias("last_sent"))
    onward = _store(moves.join(last, "receiver").where("last_sent >= moved").drop("last_sent"), f"{folder}/onward")
    start = onward.select(
        F.col("transfer_id").alias("start"), F.col("sender").alias("home"), F.col("moved").alias("left_at"), F.col("receiver").alias("account"),
        F.col("moved").alias("at"), F.lit(None).cast("timestamp_ntz").alias("before"), F.array("transfer_id").alias("chain"),
    )
    fresh = _store(start, f"{folder}/reached/0")
    opened = (
        (F.col("moved") >= F.col("at")) & (F.col("before").isNull() | (F.col("moved") < F.col("before")))
        & (F.col("moved") <= F.col("left_at") + F.make_dt_interval(F.lit(within_days)))
    )
    chain = F.concat("chain", F.array("transfer_id")).alias("chain")
    for step in count(1):
        home = fresh.join(moves, (F.col("sender") == F.col("account")) & (F.col("receiver") == F.col("home")) & opened)
        home.select("start", F.col("home").alias("account_id"), "left_at", F.col("moved").alias("returned_at"), chain).write.parquet(f"{folder}/returned/{step}")
        on = fresh.join(onward, (F.col("sender") == F.col("account")) & (F.col("receiver") != F.col("home")) & opened)
        arrivals = on.groupBy("start", F.col("receiver").alias("account")).agg(
            F.min(F.struct("moved", chain, "home", "left_at")).alias("way")
        ).select("start", "way.home", "way.left_at", "account", F.col("way.moved").alias("at"), "way.chain")
        reached = spark.read.schema(fresh.schema).parquet(f"{folder}/reached/*")
        known = reached.groupBy("start", "account").agg(F.min("at").alias("before"))
        better = arrivals.join(known, ["start", "account"], "left").where("before is null or at < before")
        fresh = _store(better.select(*fresh.columns), f"{folder}/reached/{step}")
        if fresh.isEmpty():
            break
    returned = spark.read.parquet(f"{folder}/returned/*")
    best = returned.groupBy(F.col("start").alias("transfer_id")).agg(F.min(F.struct("returned_at", "chain", "account_id", "left_at")).alias("way"))
    return best.select("transfer_id", "way.account_id", "way.left_at", "way.returned_at", "way.chain")


def fraud_proximity(
    txns: DataFrame, labels: DataFrame, transfers: DataFrame, restart: float = RESTART, precision: float = 0.002, steps_per_round: int = 4
) -> DataFrame:
    """(account_id, proximity, is_source): the share of time that a random walker from the sources spends at each account.

    The walker follows links between accounts with a successful transfer in either direction, all equally
    likely, and goes back to a random source with probability ``restart``, or always where there is no link.
    What it brings to an account in each step is added up until two steps in a row bring every account less
    than ``precision`` of its sum, which keeps the result within 1% of the exact share. Every step meets the links
    in a shuffle: sent to all tasks, the accounts would pass through the driver once a step.
    """
    spark, folder = txns.sparkSession, scratch_dir(txns.sparkSession, "proximity")
    pairs = successful(transfers).select(F.col("from_account").alias("a"), F.col("to_account").alias("b"))
    linked = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    degree = linked.groupBy("a").agg(F.count("*").alias("links"))
    links = _store(linked.join(degree, "a").select("a", "b", ((1 - restart) / F.col("links")).alias("weight")), f"{folder}/links")
    sources = fraud_sources(txns, labels).select("account_id", F.lit(1.0).alias("total"), F.lit(1.0).alias("brought"), F.lit(0.0).alias("earlier"), F.lit(True).alias("is_source"))
    walk = _store(sources, f"{folder}/0")
    for step in count(1):
        for _ in range(steps_per_round):
            moved = links.join(walk.where("brought > 0").hint("merge"), F.col("a") == F.col("account_id")).groupBy(F.col("b").alias("account_id"))
            moved = moved.agg(F.sum(F.col("brought") * F.col("weight")).alias("more"))
            more, so_far = F.coalesce("more", F.lit(0.0)), F.coalesce("total", F.lit(0.0))
            walk = walk.hint("merge").join(moved, "account_id", "full").select(
                "account_id", (so_far + more).alias("total"), more.alias("brought"), F.coalesce("brought", F.lit(0.0)).alias("earlier"),
                F.coalesce("is_source", F.lit(False)).alias("is_source"),
            )
        walk = _store(walk, f"{folder}/{step}")
        if walk.where(F.col("brought") + F.col("earlier") > precision * F.col("total")).isEmpty():
            break
    whole = walk.agg(F.sum("total").alias("whole"))
    return walk.join(F.broadcast(whole)).select("account_id", (F.col("total") / F.col("whole")).alias("proximity"), "is_source")


FRAUD_MONEY_TRAIL_SQL = """WITH RECURSIVE t AS (
  SELECT * FROM txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1
),
sources AS (
  SELECT account_id, min(txn_timestamp) AS since FROM t
  WHERE transaction_id IN (SELECT transaction_id FROM transaction_labels WHERE is_fraud) GROUP BY account_id
),
reached(account_id, since) AS (
  SELECT account_id, since FROM sources
  UNION
  SELECT to_account, transfer_timestamp FROM reached JOIN transfers ON from_account = account_id
  WHERE transfer_timestamp >= since AND lower(trim(status)) = 'success'
)
SELECT account_id, min(since) AS reached_at, account_id IN (SELECT account_id FROM sources) AS is_source
FROM reached GROUP BY account_id"""
