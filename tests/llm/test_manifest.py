"""The Merkle tree against one built in plain Python, and proofs of changed rows."""

import hashlib

import pytest

from tidelake.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, received_n_chars int, node string, place int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top of ``nodes``, and each one's siblings as pairs of those to its left and right."""
    paths, held = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[i:i + 2], held[i:i + 2]) for i in range(0, len(nodes), 2)]
        for digests, members in runs:
            for slot, some in enumerate(members):
                for i in some:
                    paths[i].append((digests[:slot], digests[slot + 1:]))
        nodes, held = [h(*digests) for digests, _ in runs], [sum(members, []) for _, members in runs]
    return nodes[0] if nodes else None, paths


def plain(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], leaf_of(row[:5]), leaf_of((*row[:3], row[5], row[4]))))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    tops = {name: tree([leaf for _, leaf, _ in sorted(groups[name])]) for name in names}
    root, over = tree([tops[name][0] for name in names])
    out = []
    for name, above in zip(names, over):
        for (doc_id, leaf, digest), path in zip(sorted(groups[name]), tops[name][1]):
            for left, right in path + above:
                digest = h(*left, digest, *right)
            proof = h(*(x for left, right in path + above for x in left + right))
            out.append((doc_id, leaf, tops[name][0], root, proof, digest, digest == root))
    return sorted(out)


def rows_of(n, langs):
    rows = []
    for i in range(n):
        n_chars = None if i % 11 == 0 else i
        rows.append((i * 7 % n, None if i % 5 == 0 else "söurce", langs[i * i % len(langs)], n_chars, None if i % 13 == 0 else "täxt" * (i % 4),
                     None if n_chars is None else n_chars + (i % 3 == 0), "other", 1))
    return rows


@pytest.mark.parametrize("levels, n, langs", [
    (12, 60, ["en", "de", None, "é", "z"]), (1, 23, ["en", "en", "de"]), (2, 37, ["en", None]), (12, 1, ["en"]), (2, 3, ["a", "b", "c"]), (3, 64, ["en"]),
])
def test_tree_and_proofs_match_plain_python(spark, levels, n, langs):
    # Blocks of few levels make the tree take several passes.
    rows = rows_of(n, langs)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = manifest.prove_rows(docs, COLUMNS, "doc_id", "lang", {"n_chars": "received_n_chars"}, levels)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect())) == plain(rows)


def test_repeated_rows_and_rows_without_key(spark):
    rows = [(None, None, None, None, None, None, None, None)] * 2 + [(1, "a", "en", 1, "x", 1, None, None)] * 3 + [(1, "b", "en", 1, "x", 1, None, None)]
    got = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA), COLUMNS, "doc_id", "lang").collect()
    assert len(got) == 6 and all(r.verified for r in got) and len({r.root for r in got}) == 1


def test_no_rows(spark):
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA), COLUMNS, "doc_id", "lang").collect() == []


def test_folding_hashes_right_siblings_only():
    parent = manifest.Parent(["a", "b"])
    parent.children = ["never read", "b"]
    assert parent.fold(1, "c") == h("a", "c") and parent.fold(0, "c") == h("c", "b")
