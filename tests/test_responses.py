"""Failover chains on small invented responses."""

import datetime

from storewarden.operators import responses as RS
from storewarden.sources.tables import SCHEMAS

START = datetime.datetime(2026, 3, 1, 12, tzinfo=datetime.timezone.utc)


def test_failures_are_chained_until_one_provider_answers(spark):
    good, bad = '{"status": 200}', '{"status": 529}'
    minutes = [
        (1, "a", "x", 0, bad), (2, "a", "y", 60, bad), (3, "a", "x", 61, None), (4, "a", "z", 61, good), (5, "a", "z", 62, good),
        (6, "a", "x", 100, bad), (7, "a", "y", 161, good), (8, "b", "x", 1, "[]"), (9, "b", None, 2, bad), (10, "b", "x", 63, bad),
        (11, None, "x", 0, bad), (12, "c", "x", None, bad), (13, "c", "x", 5, good),
    ]
    rows = [(i, agent, provider, m if m is None else START + datetime.timedelta(minutes=m), body) for i, agent, provider, m, body in minutes]
    responses = spark.createDataFrame(rows, SCHEMAS["provider_responses"])
    chains = RS.failover_chains(responses.union(responses)).collect()
    found = {r["first_response_id"]: (r["agent"], r["failures"], r["tried"], r["answered_by"]) for r in chains}
    assert len(chains) == len(found)
    # An answer more than an hour later doesn't belong to the chain, nor does the next failure.
    assert found == {1: ("a", 3, ["x", "y"], "z"), 6: ("a", 1, ["x"], None), 8: ("b", 2, ["x", None], None), 10: ("b", 1, ["x"], None)}


def test_an_outage_across_many_hours_is_one_chain(spark):
    rows = [(i, "a", "xyz"[i % 3], START + datetime.timedelta(minutes=i), "down" if i < 3000 else '{"status": 200}') for i in range(3001)]
    (chain,) = RS.failover_chains(spark.createDataFrame(rows, SCHEMAS["provider_responses"])).collect()
    assert (chain["failures"], chain["tried"], chain["answered_by"]) == (3000, ["x", "y", "z"], "x")
