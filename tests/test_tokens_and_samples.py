from trellis.operators.friends import sampled_mutual_friend_counts


def test_pairs_in_a_sampled_list_are_not_exact(spark):
    edges = [(1, 100), (1, 101), (1, 102), *((2, 100 + i) for i in range(2)), *((2, i) for i in range(200, 400))]
    counts = sampled_mutual_friend_counts(spark.createDataFrame(edges, "src bigint, dst bigint"), sample_size=10)
    exact = {(r.id, r.candidate): r.exact for r in counts.collect()}
    assert exact[100, 101] is False and exact[100, 102] is True and exact[102, 101] is True
