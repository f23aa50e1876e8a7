"""Every job with a fixed answer against its reference SQL in DuckDB.

The SQL sits beside each job's code; both run over the same raw tables, on
the sf0.01 tables and on the small tables full of nulls, repeats and
repeated keys.
"""

import importlib

import pytest

from compare import assert_same, duck
from fraudlens import jobs

MODULES = [
    "fraudlens.plans.kpis",
    "fraudlens.plans.rules",
    "fraudlens.plans.views",
    "fraudlens.plans.behaviour",
    "fraudlens.plans.quality",
    "fraudlens.plans.summaries",
    "fraudlens.plans.analytics",
    "fraudlens.plans.contracts",
    "fraudlens.plans.history",
    "fraudlens.plans.ingest",
    "fraudlens.plans.maintenance",
    "fraudlens.plans.networks",
    "fraudlens.plans.payloads",
    "fraudlens.plans.tracing",
    "fraudlens.plans.alerts",
    "fraudlens.report",
    "fraudlens.streaming.monitors",
]


def _cases():
    cases = []
    for name in MODULES:
        module = importlib.import_module(name)
        for attr in sorted(dir(module)):
            query = attr[: -len("_SQL")].lower()
            if attr.endswith("_SQL") and hasattr(jobs, query):
                cases.append((query, getattr(module, attr)))
    return cases


CASES = _cases()


def test_every_module_contributes():
    assert len(CASES) >= 80


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, dataset, query, sql):
    root = f"{data_root}/{dataset}"
    assert_same(getattr(jobs, query)(spark, root), duck(root), sql, columns=True)
