"""The auth rules against a plain-Python statement of them, row by row."""

import json
import re

import pytest
from pyspark.sql import functions as F

from storewarden.functions.auth import AUTH_PATTERN
from storewarden.operators import responses as RS
from storewarden.sources.tables import SCHEMAS, read_table

from .conftest import data

PATTERN = re.compile(AUTH_PATTERN, re.IGNORECASE | re.ASCII)


def _load(text):
    def reject(token):
        raise ValueError(token)

    if text is None:
        return None, False
    try:
        return json.loads(text, parse_constant=reject), True
    except ValueError:
        return None, False


def strict(text):
    doc, ok = _load(text)
    if not ok or not isinstance(doc, dict):
        return False
    status = doc.get("status")
    if isinstance(status, (int, float)) and not isinstance(status, bool) and status == 401:
        return True
    msg = doc.get("message")
    return isinstance(msg, str) and PATTERN.search(msg) is not None


def deep(text):
    doc, ok = _load(text)
    if not ok:
        return False
    stack = [doc]
    while stack:
        x = stack.pop()
        if isinstance(x, str) and PATTERN.search(x):
            return True
        if isinstance(x, dict):
            stack.extend(x.values())
        elif isinstance(x, list):
            stack.extend(x)
    return strict(text)


# Made-up provider payloads for the test, one per rule boundary.
PAYLOADS = [
    '{"status":401,"message":"denied"}',
    '{"status":500,"message":"错误401了"}',
    '{"status":200,"content":[{"type":"text","text":"we discussed Unauthorized access"}]}',
    '{"status":200,"a":{"b":["invalid_token"]}}',
    '{"status":500,"message":"request 14010 ran out of token budget"}',
    "not json",
    None,
    '{"status":"401","message":"fine"}',
    '{"error":{"status":401,"message":"Unauthorized"}}',
    '["cut", 401]',
    '"Authentication Failed"',
    '{"status":401.0}',
    '{"message":{"text":"unauthorised"}}',
    '{"unauthorized": "key only"}',
    '{"status":200,"message":"x401"}',
    '{"status":200,"message":"_401"}',
    '{"status":200,"message":"401-retry"}',
    '{"status":200,"message":"INVALID-TOKEN"}',
    '{"status":200,"message":"invalid  token"}',
    '{"status":200,"message":"authorization failed"}',
    '{"status":200,"message":"\\u0075nauthorized"}',
    '{"status":200,"message":"\\u726e401"}',
    '{"status": 401, "message": "truncated',
    '{"status":401} trailing',
    '{"status":401}] trailing',
    '{"status":401},{"status":401}',
    '{"status":200,"a":"line\\n401"}',
    '{"status":200,"a":"quote \\"unauthorized\\""}',
    '{"status":200,"unauthorized":{"401":"fine"},"n":401}',
    '{"status":200,"a":["x","401"],"b":"\\\\"}',
    " \n{\"status\":401}\n",
    "",
    '"401',
]


def test_rules_on_boundary_payloads(spark):
    rows = [(i, "a", "p", None, p) for i, p in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, SCHEMAS["provider_responses"])
    got = {r["response_id"]: (r["strict"], r["deep"], r["false_positive"]) for r in RS.classify(df).collect()}
    for i, p in enumerate(PAYLOADS):
        s, d = strict(p), deep(p)
        assert got[i] == (s, d, d and not s), p


def test_deeply_nested_and_repeated_names_are_unparsable(spark):
    # Made-up payloads for the test.
    payloads = ["[" * 100_000, "[" * 5000 + '"unauthorized"' + "]" * 5000, '{"status":200,"status":401}', '{"a":"' + "x" * 200_000 + ' unauthorized"}']
    df = spark.createDataFrame([(i, "a", "p", None, p) for i, p in enumerate(payloads)], SCHEMAS["provider_responses"])
    got = {r["response_id"]: (r["strict"], r["deep"]) for r in RS.classify(df).collect()}
    assert got == {0: (False, False), 1: (False, False), 2: (False, False), 3: (False, True)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rules_on_every_response(spark, dataset):
    responses = read_table(spark, data(dataset), "provider_responses")
    got = {r["response_id"]: (r["strict"], r["deep"]) for r in RS.classify(responses).collect()}
    payloads = {r["response_id"]: r["payload"] for r in responses.select("response_id", "payload").collect()}
    assert got and len(got) == len(payloads)
    wrong = [(i, p) for i, p in payloads.items() if got[i] != (strict(p), deep(p))]
    assert not wrong, wrong[:5]


def test_strict_implies_deep_and_rates(spark):
    responses = read_table(spark, data("sf0.01"), "provider_responses")
    flagged = RS.classify(responses)
    assert flagged.filter(F.col("strict") & ~F.col("deep")).count() == 0
    rates = RS.provider_error_rates(responses).collect()
    counts = {}
    for r in responses.collect():
        day = counts.setdefault((r["provider"], r["received_at"].date()), [0, 0, 0])
        doc, ok = _load(r["payload"])
        status = doc.get("status") if ok and isinstance(doc, dict) else None
        day[0] += 1
        day[1] += isinstance(status, bool) or not isinstance(status, (int, float)) or status != 200
        day[2] += strict(r["payload"])
    assert {(r["provider"], r["day"]): [r["responses"], r["failed"], r["auth"]] for r in rates} == counts
    assert all(r["failed_share"] == r["failed"] / r["responses"] for r in rates)
