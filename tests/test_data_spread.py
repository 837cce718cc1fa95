"""Following tagged data through statements, against a plain replay in time order."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta, timezone

from keepsake.functions.timecols import to_micros
from keepsake.plans.access_review import sensitive_data_spread

T0 = datetime(2026, 11, 1, tzinfo=timezone.utc)


def test_spread_matches_a_replay_of_all_statements(spark, workdir):
    # made-up statements over 30 objects, several at the same instant; objects 0 and 1 are tagged
    rng = random.Random(5)
    statements = [(rng.randrange(40), rng.sample(range(30), 2), rng.sample(range(30), rng.randrange(3))) for _ in range(60)]
    listed = lambda ids: json.dumps([{"objectId": i, "objectName": f"DB.S.T{i}"} for i in ids])
    rows = [(T0 + timedelta(minutes=t), listed(read), listed(changed)) for t, read, changed in statements]
    rows += [(None, listed([0]), listed([29])), (T0, "not json", listed([28])), (T0, None, None), rows[0]]
    spark.createDataFrame(
        rows, "query_start_time timestamp, base_objects_accessed string, objects_modified string"
    ).write.parquet(f"{workdir}/access_history.parquet")
    tags = [("PII", 0, None), ("PII", 1, None), ("PII", 1, None), ("PII", 2, T0), ("pii", 3, None), ("PII", None, None)]
    spark.createDataFrame(tags, "tag_name string, object_id bigint, object_deleted timestamp").write.parquet(
        f"{workdir}/tag_references.parquet"
    )
    since = {0: -1, 1: -1}
    for now in range(40):
        before = dict(since)
        for t, read, changed in statements:
            if t == now and any(o in before for o in read):
                for o in changed:
                    # an object that a statement both reads and changes gains nothing from itself
                    if any(r in before and r != o for r in read):
                        since.setdefault(o, now)
    want = {o: (f"DB.S.T{o}", to_micros(T0 + timedelta(minutes=t))) for o, t in since.items() if o > 1}
    got = {r.object_id: (r.object_name, to_micros(r.received_at)) for r in sensitive_data_spread(spark, workdir).collect()}
    assert len(want) > 5 and got == want
