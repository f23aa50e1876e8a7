"""Shared pieces of the reference SQL kept beside each job.

Each job that has a fixed answer carries a DuckDB statement computing the same
result over the raw tables (registered as views under their table names). The
tests run both and compare. These fragments keep the statements short.
"""

# The latest version of every transaction.
CURRENT_TXNS = """t AS (
  SELECT * FROM txns
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1
)"""


def avg6(expr: str) -> str:
    """Half-up mean to six places, computed in integers to avoid float error."""
    c = f"CAST(sum({expr}) * 100 AS HUGEINT)"
    n = f"count({expr})"
    return (
        f"CAST(sign({c}) * ((abs({c}) * 20000 + {n}) // (2 * {n})) AS DECIMAL(38,0))"
        " * CAST(0.000001 AS DECIMAL(7,6))"
    )


def norm(expr: str) -> str:
    return f"lower(trim({expr}))"
