"""Physical plans: pushdown, one exchange, no Python in the flagship, one parser."""

import contextlib
import io
import re

from flowlens.plans import queries as q


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_flagship_plan(spark, sf_dir):
    plan = _plan(q.host_minute_profile(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(path), StringStartsWith(path,nfcapd)" in plan
    assert "Or(StringContains(value,202.113.),StringContains(value,59.67.))" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    tree = plan.split("\n\n")[0]
    assert tree.count("HashAggregate (") == 2, tree
    # The aggregation's exchange, plus the parse spread that only small inputs get.
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", tree)) <= 2, tree


def test_parser_runs_once(spark, sf_dir):
    plan = q.host_minute_profile(spark, sf_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_remove(split(value") == 1


def test_top_talkers_limits_before_the_shuffle(spark, sf_dir):
    plan = _plan(q.top_talkers(spark, sf_dir)).split("\n\n")[0]
    assert "WindowGroupLimit" in plan, plan


def test_spread_profile_plan(spark, sf_dir):
    plan = _plan(q.spread_minute_profile(spark, sf_dir))
    assert "Or(StringContains(value,202.113.),StringContains(value,59.67.))" in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    tree = plan.split("\n\n")[0]
    # Minutes and endpoints are narrow generators; one partial and one final aggregate.
    assert tree.count("Generate (") >= 2 and tree.count("HashAggregate (") == 2, tree
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", tree)) <= 2, tree
