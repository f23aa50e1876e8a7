"""Networks of linked accounts and customers.

* ``transfer_network_components``: accounts grouped into networks connected
  by transfers in either direction, exposing rings of linked accounts;
* ``shared_identity_clusters``: customers linked by cards with the same card
  number or by logging in to each other's accounts;
* ``customer_duplicates``: customer records that probably describe one person.

Links that come from a shared attribute (one card number on many owners) are
written as a star to the attribute's smallest owner rather than as all pairs,
which keeps the edge list linear in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import norm
from fraudlens.operators.components import connected_components, with_sizes
from fraudlens.session import scratch_dir

#: Edits between two spellings of one name.
NAME_EDITS = 2

#: Names up to this length are compared by what is left after dropping letters, longer ones by their thirds.
LONGEST_DROPPED = 32


def transfer_network_components(transfers: DataFrame) -> DataFrame:
    """(account_id, component_id, component_size) for every account in a transfer."""
    edges = transfers.select(F.col("from_account").alias("src"), F.col("to_account").alias("dst"))
    labels = with_sizes(connected_components(edges))
    return labels.select(
        F.col("node").alias("account_id"),
        F.col("component").alias("component_id"),
        "component_size",
    )


def identity_links(accounts: DataFrame, cards: DataFrame, logins: DataFrame) -> DataFrame:
    """Edges (src, dst) between customers sharing a card number or logging in to
    an account the other owns."""
    owners = accounts.select("account_id", F.col("customer_id").alias("owner"))
    holders = (
        cards.where(F.col("account_id").isNotNull())
        .select("card_number_hash", "account_id")
        .join(owners, "account_id")
        .select("card_number_hash", "owner")
        .distinct()
    )
    first_holder = holders.groupBy("card_number_hash").agg(F.min("owner").alias("first_owner"))
    by_card = holders.join(first_holder, "card_number_hash").select(
        F.col("owner").alias("src"), F.col("first_owner").alias("dst")
    )
    by_login = (
        logins.where(F.col("account_id").isNotNull())
        .select("customer_id", "account_id")
        .distinct()
        .join(owners, "account_id")
        .select(F.col("customer_id").alias("src"), F.col("owner").alias("dst"))
    )
    return by_card.unionByName(by_login).where(F.col("src") != F.col("dst")).distinct()


def shared_identity_clusters(accounts: DataFrame, cards: DataFrame, logins: DataFrame) -> DataFrame:
    """(customer_id, cluster_id, cluster_size) for customers in clusters of two or more."""
    labels = with_sizes(connected_components(identity_links(accounts, cards, logins)))
    return labels.where(F.col("component_size") >= 2).select(
        F.col("node").alias("customer_id"),
        F.col("component").alias("cluster_id"),
        F.col("component_size").alias("cluster_size"),
    )


def _name_keys(name: Column) -> Column:
    """Hashes of which any two names at most two edits apart have one in common.

    Two edits leave two short names with a common rest after dropping up to two letters from each. In a long name
    they leave one third whole, at most two places off; it is looked for there for every length the other can have.
    """
    size = F.char_length(name)
    dropped = F.flatten(F.transform(F.sequence(F.lit(0), size), lambda i: F.transform(F.sequence(i, size), lambda j: F.xxhash64(
        F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1, j - i - 1), F.substr(name, j + 1))
    ))))
    third = lambda length, part: F.floor(length * part / 3).cast("int")
    places = F.sequence(F.lit(-NAME_EDITS), F.lit(NAME_EDITS))
    part_of = lambda length, part, shift: F.xxhash64(
        length, part, F.substr(name, F.greatest(third(length, part) + 1 + shift, F.lit(1)), third(length, part + 1) - third(length, part))
    )
    thirds = F.flatten(F.transform(places, lambda more: F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(2)), lambda part: F.transform(places, lambda shift: part_of(size + more, part, shift))
    ))))
    none = F.array().cast("array<bigint>")
    short = F.when(size <= LONGEST_DROPPED, dropped).otherwise(none)
    return F.array_distinct(F.concat(short, F.when(size > LONGEST_DROPPED - NAME_EDITS, thirds).otherwise(none)))


def duplicate_links(customers: DataFrame) -> DataFrame:
    """Edges (src, dst) between customers with one email address, or with one birth date and names two edits apart.

    Customers with equal names and birth dates are a star; only different names are compared, and only those that
    share a key. A name has hundreds of keys, so these are paired as bare numbers, and names are looked up for the
    pairs alone. All joins are shuffles: a table that grows with the customers must not pass through the driver.
    """
    email = customers.select("customer_id", norm("email").alias("email")).where("email <> ''")
    by_email = email.hint("merge").join(email.groupBy("email").agg(F.min("customer_id").alias("dst")), "email").select(F.col("customer_id").alias("src"), "dst")
    named = customers.select("customer_id", "date_of_birth", norm("first_name").alias("a"), norm("last_name").alias("b")).where(
        "a <> '' and b <> '' and date_of_birth is not null"
    ).select("customer_id", "date_of_birth", F.concat_ws(" ", "a", "b").alias("name"))
    names = named.groupBy("date_of_birth", "name").agg(F.min("customer_id").alias("dst"))
    by_name = named.hint("merge").join(names, ["date_of_birth", "name"]).select(F.col("customer_id").alias("src"), "dst")
    exploded = names.select("date_of_birth", F.col("dst").alias("id"), F.explode(_name_keys(F.col("name"))).alias("key"))
    keyed = exploded.select(F.xxhash64("date_of_birth", "key").alias("key"), "id")
    pairs = keyed.hint("merge").join(keyed.select("key", F.col("id").alias("dst")), "key").where("id < dst").select("id", "dst").distinct()
    one = names.select(F.col("dst").alias("id"), "date_of_birth", "name")
    other = names.select("dst", "date_of_birth", F.col("name").alias("other"))
    near = pairs.hint("merge").join(one, "id").hint("merge").join(other, ["dst", "date_of_birth"]).where(F.levenshtein("name", "other", NAME_EDITS) >= 0)
    by_spelling = near.select(F.col("id").alias("src"), "dst")
    return by_email.unionByName(by_name).unionByName(by_spelling).where(F.col("src") != F.col("dst")).distinct()


def customer_duplicates(customers: DataFrame) -> DataFrame:
    """(customer_id, group_id, group_size) for customer records that probably describe one person."""
    spark, folder = customers.sparkSession, scratch_dir(customers.sparkSession, "duplicate-links")
    duplicate_links(customers).write.parquet(folder)
    labels = with_sizes(connected_components(spark.read.parquet(folder)))
    return labels.select(
        F.col("node").alias("customer_id"), F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )


def _components_sql(edges: str, nodes: str) -> str:
    return f"""WITH RECURSIVE e AS ({edges}),
sym AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
reach(node, other) AS (
  SELECT node, node FROM ({nodes})
  UNION
  SELECT r.node, sym.b FROM reach r JOIN sym ON r.other = sym.a
),
lab AS (SELECT node, min(other) AS comp FROM reach GROUP BY node)
SELECT node, comp, count(*) OVER (PARTITION BY comp) AS size FROM lab"""


TRANSFER_NETWORK_COMPONENTS_SQL = f"""SELECT node AS account_id, comp AS component_id, size AS component_size FROM (
{_components_sql(
    "SELECT from_account AS a, to_account AS b FROM transfers WHERE from_account <> to_account",
    "SELECT from_account AS node FROM transfers UNION SELECT to_account FROM transfers",
)})"""

_IDENTITY_EDGES = """SELECT DISTINCT a1.customer_id AS a, a2.customer_id AS b
  FROM cards c1 JOIN accounts a1 ON c1.account_id = a1.account_id
  JOIN cards c2 ON c1.card_number_hash = c2.card_number_hash
  JOIN accounts a2 ON c2.account_id = a2.account_id
  WHERE a1.customer_id <> a2.customer_id
  UNION
  SELECT l.customer_id, a.customer_id FROM logins l JOIN accounts a ON l.account_id = a.account_id
  WHERE l.customer_id <> a.customer_id"""

SHARED_IDENTITY_CLUSTERS_SQL = f"""SELECT node AS customer_id, comp AS cluster_id, size AS cluster_size FROM (
{_components_sql(_IDENTITY_EDGES, "SELECT a AS node FROM e UNION SELECT b FROM e")}) WHERE size >= 2"""

_DUPLICATE_EDGES = """SELECT x.customer_id AS a, y.customer_id AS b FROM n x JOIN n y ON x.customer_id <> y.customer_id
  AND ((x.email = y.email AND x.email <> '')
    OR (x.date_of_birth = y.date_of_birth AND x.a <> '' AND x.b <> '' AND y.a <> '' AND y.b <> ''
      AND levenshtein(x.a || ' ' || x.b, y.a || ' ' || y.b) <= 2))"""

CUSTOMER_DUPLICATES_SQL = f"""WITH n AS (
  SELECT customer_id, date_of_birth, lower(trim(email)) AS email, lower(trim(first_name)) AS a, lower(trim(last_name)) AS b FROM customers
)
SELECT node AS customer_id, comp AS group_id, size AS group_size FROM (
{_components_sql(_DUPLICATE_EDGES, "SELECT a AS node FROM e")}) WHERE size >= 2"""
