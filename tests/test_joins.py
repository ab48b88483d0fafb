"""A join side is broadcast only when its row count is proven within the bound."""

from __future__ import annotations

import contextlib
import io

from dirlens.functions.joins import broadcast_if_small


@contextlib.contextmanager
def no_automatic_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_small_side_is_broadcast_and_large_side_is_not(spark):
    big = spark.range(1000).withColumnRenamed("id", "k")
    dim = spark.range(10).withColumnRenamed("id", "k")
    with no_automatic_broadcast(spark):
        small = big.join(broadcast_if_small(dim, max_rows=10), "k")
        assert "BroadcastHashJoin" in plan_of(small)
        large = big.join(broadcast_if_small(dim, max_rows=9), "k")
        assert "BroadcastHashJoin" not in plan_of(large)
        assert small.count() == large.count() == 10
