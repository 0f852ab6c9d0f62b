import random
from collections import Counter
from itertools import combinations

from termloom.analysis import cooccurrence
from termloom.operators.joins import pairs_within
from termloom.runtime import local_table
from tests.helpers import assert_same_rows, settings


def test_avoids_pair_explosion_with_many_oversized_samples(spark, monkeypatch):
    rng = random.Random(0)
    samples = [{0, 1} for _ in range(40)]
    for term in range(2, 4000):
        for sample in rng.sample(samples, 2):
            sample.add(term)
    naive_pair_count = sum(len(terms) * (len(terms) - 1) // 2 for terms in samples)
    samples += [set(rng.sample(range(60), 5)) for _ in range(50)] + [
        set(range(5000, 5025))
    ] * 4
    rows = [
        ("s", "study", str(n), f"{term:04d}")
        for n, terms in enumerate(samples)
        for term in terms
    ]
    resolved_df = local_table(
        spark,
        rows,
        "source_name string, study string, bioentity string, object_id string",
    )
    pair_dfs = []

    def spy_pairs_within(*args):
        pair_dfs.append(pairs_within(*args))
        return pair_dfs[-1]

    monkeypatch.setattr(cooccurrence, "pairs_within", spy_pairs_within)
    expected_counts = Counter(
        pair for terms in samples for pair in combinations(sorted(terms), 2)
    )
    with settings(spark, {"termloom.rowsPerTask": "400"}):
        assert_same_rows(
            cooccurrence.find_cooccurring_pairs(resolved_df).select(
                "object_a", "object_b", "n_both"
            ),
            [
                (f"{a:04d}", f"{b:04d}", n)
                for (a, b), n in expected_counts.items()
                if n > 1
            ],
        )
    assert sum(df.count() for df in pair_dfs) < naive_pair_count / 20
