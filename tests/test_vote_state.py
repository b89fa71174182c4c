"""Decisions kept from a streamed log: any split of the log into batches, with re-delivered
rows, gives the same decisions as a plain reading of what has arrived."""

import random
import tempfile
from collections import Counter

from trellis.streaming.jobs import resolve_vote_stream

from comparing import rows_of


def plain_resolve(rows, n_voters, default):
    """(status, decided_ballot, decided_value, latest_value) from (ballot, voter, value) rows."""
    votes = {(b, v, voter) for b, voter, v in rows if v is not None}
    support = Counter((b, v) for b, v, _ in votes)
    chosen = {}
    for (b, v), count in support.items():
        if count >= n_voters // 2 + 1:
            chosen[v] = min(chosen.get(v, b), b)
    status = "undecided" if not chosen else "decided" if len(chosen) == 1 else "conflict"
    first = min(((b, v) for v, b in chosen.items()), default=(None, None))
    if votes:
        top = max(b for b, _, _ in votes)
        latest = min(v for b, v, _ in votes if b == top)
    else:
        latest = default
    return status, first[0], first[1], latest


def test_batches_and_redelivery_end_at_the_batch_result(spark):
    rng = random.Random(5)
    log = [(item, rng.randint(1, 4), rng.randint(1, 5), rng.choice([None, -2, -1, 0, 0, 1]))
           for item in range(400) for _ in range(rng.randint(1, 40))]
    rng.shuffle(log)
    source = tempfile.mkdtemp(prefix="trellis-votes-")
    for start, upto in ((0, 500), (0, 500), (400, 3000), (3000, len(log))):
        arrived = spark.createDataFrame(log[start:upto], "item_id bigint, ballot bigint, voter bigint, value bigint")
        arrived.coalesce(2).write.mode("append").parquet(source)
        items = {}
        for item, *vote in log[:upto]:
            items.setdefault(item, []).append(vote)
        expected = [(item, *plain_resolve(votes, 5, 0)) for item, votes in items.items()]
        found = resolve_vote_stream(spark, source, f"{source}-out", n_voters=5, default=0, max_files_per_trigger=1)
        assert rows_of(found) == sorted(expected, key=repr)
