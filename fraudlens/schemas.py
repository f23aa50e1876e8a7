"""Declared shape of the ten bank tables and the customer change feed.

Everything a job needs to know about a table lives here: its Spark schema,
primary key, required columns, allowed enum values, declared string lengths,
column defaults and foreign keys. Jobs read these declarations instead of
repeating them, so one edit changes every check and loader at once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
SCORE = DecimalType(5, 2)

# Allowed values of the enum-like text columns, compared trimmed and lower-cased.
ACCOUNT_TYPES = ("savings", "current", "salary", "loan", "credit")
ACCOUNT_STATUSES = ("active", "closed", "frozen")
CARD_TYPES = ("debit", "credit")
CARD_STATUSES = ("active", "blocked", "expired")
TRANSACTION_TYPES = (
    "debit",
    "credit",
    "transfer",
    "fee",
    "refund",
    "cash_withdrawal",
    "deposit",
    "payment",
)
TRANSACTION_STATUSES = ("success", "failed", "pending", "reversed")
CHANNELS = ("atm", "branch", "pos", "netbanking", "upi", "mobile", "ivr", "api")
ALERT_STATUSES = ("open", "investigating", "closed", "false_positive")
TRANSFER_STATUSES = ("success", "failed", "pending")
LABEL_SOURCES = ("investigation", "manual", "model")


@dataclass(frozen=True)
class Table:
    """Declaration of one table."""

    name: str
    schema: StructType
    key: str
    required: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    # column -> (parent table, parent key)
    references: dict[str, tuple[str, str]] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    json_columns: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# ``now`` marks a default of the load time (the job's ``as_of``).
NOW = object()

CUSTOMERS = Table(
    name="customers",
    schema=_schema(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("date_of_birth", DateType()),
        ("created_at", TimestampType()),
        ("updated_at", TimestampType()),
    ),
    key="customer_id",
    required=("customer_id",),
    lengths={"first_name": 100, "last_name": 100, "email": 255, "phone": 20},
    defaults={"created_at": NOW, "updated_at": NOW},
    unique=("email",),
)

BRANCHES = Table(
    name="branches",
    schema=_schema(
        ("branch_id", LongType()),
        ("branch_code", StringType()),
        ("name", StringType()),
        ("city", StringType()),
        ("state", StringType()),
        ("country", StringType()),
        ("created_at", TimestampType()),
    ),
    key="branch_id",
    required=("branch_id",),
    lengths={"branch_code": 20, "name": 255, "city": 100, "state": 100, "country": 100},
    defaults={"created_at": NOW},
    unique=("branch_code",),
)

ACCOUNTS = Table(
    name="accounts",
    schema=_schema(
        ("account_id", LongType()),
        ("customer_id", LongType()),
        ("account_number", StringType()),
        ("account_type", StringType()),
        ("currency", StringType()),
        ("opened_date", DateType()),
        ("status", StringType()),
        ("branch_id", LongType()),
        ("balance", MONEY),
        ("created_at", TimestampType()),
    ),
    key="account_id",
    required=("account_id", "customer_id"),
    enums={"account_type": ACCOUNT_TYPES, "status": ACCOUNT_STATUSES},
    lengths={"account_number": 30, "currency": 3},
    defaults={
        "account_type": "savings",
        "currency": "INR",
        "status": "active",
        "balance": 0,
        "created_at": NOW,
    },
    references={"customer_id": ("customers", "customer_id"), "branch_id": ("branches", "branch_id")},
    unique=("account_number",),
)

CARDS = Table(
    name="cards",
    schema=_schema(
        ("card_id", LongType()),
        ("account_id", LongType()),
        ("card_number_hash", StringType()),
        ("card_type", StringType()),
        ("scheme", StringType()),
        ("expiry_date", DateType()),
        ("status", StringType()),
        ("issued_at", DateType()),
    ),
    key="card_id",
    required=("card_id", "account_id", "card_number_hash"),
    enums={"card_type": CARD_TYPES, "status": CARD_STATUSES},
    lengths={"card_number_hash": 64, "scheme": 50},
    defaults={"card_type": "debit", "status": "active"},
    references={"account_id": ("accounts", "account_id")},
)

MERCHANTS = Table(
    name="merchants",
    schema=_schema(
        ("merchant_id", LongType()),
        ("merchant_name", StringType()),
        ("merchant_category_code", StringType()),
        ("city", StringType()),
        ("country", StringType()),
        ("created_at", TimestampType()),
    ),
    key="merchant_id",
    required=("merchant_id",),
    lengths={"merchant_name": 255, "merchant_category_code": 10, "city": 100, "country": 100},
    defaults={"created_at": NOW},
)

TXNS = Table(
    name="txns",
    schema=_schema(
        ("transaction_id", LongType()),
        ("account_id", LongType()),
        ("related_account_id", LongType()),
        ("card_id", LongType()),
        ("merchant_id", LongType()),
        ("branch_id", LongType()),
        ("transaction_type", StringType()),
        ("amount", MONEY),
        ("currency", StringType()),
        ("order_id", StringType()),
        ("status", StringType()),
        ("channel", StringType()),
        ("txn_timestamp", TimestampNTZType()),
        ("created_at", TimestampType()),
        ("merchant_city", StringType()),
        ("merchant_country", StringType()),
        ("txn_raw_json", StringType()),
    ),
    key="transaction_id",
    required=("transaction_id", "account_id", "transaction_type", "amount", "txn_timestamp"),
    enums={
        "transaction_type": TRANSACTION_TYPES,
        "status": TRANSACTION_STATUSES,
        "channel": CHANNELS,
    },
    lengths={
        "currency": 3,
        "order_id": 100,
        "merchant_city": 100,
        "merchant_country": 100,
    },
    defaults={"currency": "INR", "status": "success", "channel": "mobile", "created_at": NOW},
    references={
        "account_id": ("accounts", "account_id"),
        "card_id": ("cards", "card_id"),
        "merchant_id": ("merchants", "merchant_id"),
        "branch_id": ("branches", "branch_id"),
    },
    json_columns=("txn_raw_json",),
)

MERCHANT_LOCATIONS = Table(
    name="merchant_locations",
    schema=_schema(("merchant_id", LongType()), ("latitude", DoubleType()), ("longitude", DoubleType())),
    key="merchant_id",
    required=("merchant_id",),
)

LOGINS = Table(
    name="logins",
    schema=_schema(
        ("login_id", LongType()),
        ("customer_id", LongType()),
        ("account_id", LongType()),
        ("login_time", TimestampNTZType()),
        ("device_info", StringType()),
        ("ip_address", StringType()),
        ("success", BooleanType()),
        ("location", StringType()),
    ),
    key="login_id",
    required=("login_id", "customer_id", "login_time"),
    lengths={"device_info": 512, "ip_address": 45, "location": 255},
    defaults={"success": True},
    references={"customer_id": ("customers", "customer_id")},
)

FRAUD_ALERTS = Table(
    name="fraud_alerts",
    schema=_schema(
        ("alert_id", LongType()),
        ("transaction_id", LongType()),
        ("account_id", LongType()),
        ("alert_type", StringType()),
        ("alert_score", SCORE),
        ("alert_status", StringType()),
        ("created_at", TimestampType()),
        ("closed_at", TimestampType()),
        ("investigator", StringType()),
        ("notes", StringType()),
    ),
    key="alert_id",
    required=("alert_id",),
    enums={"alert_status": ALERT_STATUSES},
    lengths={"alert_type": 100, "investigator": 255},
    defaults={"alert_status": "open", "created_at": NOW},
    references={
        "transaction_id": ("txns", "transaction_id"),
        "account_id": ("accounts", "account_id"),
    },
)

TRANSFERS = Table(
    name="transfers",
    schema=_schema(
        ("transfer_id", LongType()),
        ("from_account", LongType()),
        ("to_account", LongType()),
        ("amount", MONEY),
        ("transfer_timestamp", TimestampNTZType()),
        ("status", StringType()),
        ("created_at", TimestampType()),
    ),
    key="transfer_id",
    required=("transfer_id", "from_account", "to_account", "amount", "transfer_timestamp"),
    enums={"status": TRANSFER_STATUSES},
    defaults={"status": "success", "created_at": NOW},
)

TRANSACTION_LABELS = Table(
    name="transaction_labels",
    schema=_schema(
        ("transaction_id", LongType()),
        ("is_fraud", BooleanType()),
        ("label_source", StringType()),
        ("labeled_at", TimestampType()),
    ),
    key="transaction_id",
    required=("transaction_id",),
    enums={"label_source": LABEL_SOURCES},
    defaults={"is_fraud": False, "label_source": "manual"},
    references={"transaction_id": ("txns", "transaction_id")},
)

CUSTOMER_UPDATES = Table(
    name="customer_updates",
    schema=_schema(
        ("customer_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("email", StringType()),
        ("phone", StringType()),
        ("date_of_birth", DateType()),
        ("changed_at", TimestampType()),
    ),
    key="customer_id",
    required=("customer_id", "changed_at"),
)

TABLES: dict[str, Table] = {
    t.name: t
    for t in (
        CUSTOMERS,
        BRANCHES,
        ACCOUNTS,
        CARDS,
        MERCHANTS,
        MERCHANT_LOCATIONS,
        TXNS,
        LOGINS,
        FRAUD_ALERTS,
        TRANSFERS,
        TRANSACTION_LABELS,
        CUSTOMER_UPDATES,
    )
}

# The ten tables of the bank model, parents before children.
BANK_TABLES = (
    "customers",
    "branches",
    "accounts",
    "cards",
    "merchants",
    "txns",
    "logins",
    "fraud_alerts",
    "transfers",
    "transaction_labels",
)

TXN_COLUMNS = TXNS.columns
