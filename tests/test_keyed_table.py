"""The stored table of current messages: any order, failures, restarts."""

import pytest

import models as M
from msgflow.streaming import jobs as J
from msgflow.streaming import runs as R


def newest(folder):
    best = {}
    for r in M.table(folder, "enriched_messages"):
        mid, flag, following = M.declared(r["value"], 64)
        if mid is not None:
            at = (r["timestamp"], r["topic"], r["partition"], r["offset"])
            if mid not in best or at > best[mid][0]:
                best[mid] = (at, flag, following)
    return {mid: (flag, following, at[0].replace(tzinfo=None)) for mid, (at, flag, following) in best.items()}


def stored(rows):
    rows = rows.collect()
    got = {r.message_id: (r.is_even, r.next_message_id, r.updated_at) for r in rows}
    assert len(got) == len(rows)
    return got


def test_current_messages_of_whole_tables(spark, data_dir):
    got = R.current_messages_stream(spark, data_dir)
    assert got.columns == ["message_id", "is_even", "next_message_id", "updated_at"]
    assert stored(got) == newest(data_dir)


def test_a_change_that_is_not_published_is_not_seen(spark, scratch):
    table = J.current_messages(spark, f"{scratch}/table", buckets=4)

    def rows(ids, day, *more):
        at = [f"timestamp'2026-01-0{day} 00:00:00' as updated_at", "'t' as topic", "0 as partition", f"{day}L as offset"]
        return ids.selectExpr("id as message_id", *at, "true as is_even", f"{day}L as next_message_id", *more)

    table.merge(rows(spark.range(3), 1), 0, J.newest_messages)
    # Rows of a second change without its list, as a failed run leaves them.
    rows(spark.range(3), 2, "0 as bucket").write.partitionBy("bucket").parquet(f"{scratch}/table/data/version=1")
    assert {r.offset for r in table.read().collect()} == {1}
    table.merge(rows(spark.range(2, 4), 3), 1, J.newest_messages)
    want = {0: 1, 1: 1, 2: 3, 3: 3}
    assert {r.message_id: r.offset for r in table.read().collect()} == want
    table.merge(rows(spark.range(9), 4), 1, J.newest_messages)
    assert {r.message_id: r.offset for r in table.read().collect()} == want
