import random

import numpy as np

from tidelake.llm import near_copies


def _groups(sets):
    """The smallest index that links lead to, by comparing all pairs."""
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def _near_copies(rng, base, n, changes):
    for _ in range(n):
        text = list(base)
        for _ in range(rng.randrange(changes)):
            text[rng.randrange(len(text))] = f"new{rng.randrange(10**6)}"
        yield text


def test_groups_of_a_block_equal_all_pairs():
    rng = random.Random(5)
    common = list(range(60))
    sets = [set(rng.sample(range(100, 10**6), 12)) | set(common) for _ in range(60)]  # linked through what is common
    sets += [set(rng.sample(range(100, 10**6), 40)) | set(common) for _ in range(30)]  # not similar enough
    for size in (4, 5, 9, 40):
        base = rng.sample(range(100, 10**6), size)
        sets += [set(base[k:]) | {10**7 + rng.randrange(10**6) for _ in range(k // 2)} for k in range(size // 3 + 1)]
    rng.shuffle(sets)
    found = near_copies.linked_groups([np.array(sorted(s), np.uint64) for s in sets]).tolist()
    expected = _groups(sets)
    assert len(set(zip(found, expected, strict=True))) == len(set(found)) == len(set(expected))


def test_links_between_blocks_are_found(spark, monkeypatch):
    rng = random.Random(7)
    passage = [f"p{k}" for k in range(40)]
    texts = []
    for size in (12, 30, 60, 60, 120):
        texts += _near_copies(rng, [f"w{rng.randrange(10**6)}" for _ in range(size)] + passage, 25, 5)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    monkeypatch.setattr(near_copies, "BLOCK", 300)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert found == dict(enumerate(_groups(sets)))


def test_a_filter_takes_as_many_jobs_for_many_partitions(spark):
    values = spark.range(5000).selectExpr("xxhash64(id) AS place")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.sparkContext.setJobGroup("filter", "filter")
    try:
        filled = near_copies._bit_filter(values, "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert near_copies._passes(values.toPandas()["place"].to_numpy(np.int64), filled).all()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("filter")) < 4
