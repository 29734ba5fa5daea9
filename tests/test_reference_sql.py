"""Every job with a reference SQL statement returns exactly the rows DuckDB returns."""

import pytest

from storewarden.plans import assembly, audit, gateway, health, incidents, notes, repair, responses, stores, streams

from .conftest import data
from .oracle import duck, duck_rows, spark_rows

MODULES = [audit, health, repair, assembly, gateway, incidents, notes, responses, stores, streams]

CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
]

# Jobs whose result is legitimately empty on the small tables.
MAY_BE_EMPTY = {"oversized_conversations", "trace_crashes"}


@pytest.fixture(scope="module")
def connections():
    return {d: duck(data(d)) for d in ("sf0.01", "odd")}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.rsplit('.', 1)[1]}.{n}" for m, n in CASES])
def test_job_matches_reference_sql(spark, connections, module, name, dataset):
    got = spark_rows(getattr(module, name)(spark, data(dataset)))
    want = duck_rows(connections[dataset], getattr(module, f"{name.upper()}_SQL"))
    assert got == want
    if dataset == "sf0.01" and name not in MAY_BE_EMPTY:
        assert got, "the comparison is only meaningful when the result has rows"


def test_cases_cover_many_jobs():
    assert len(CASES) >= 45
