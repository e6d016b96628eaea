import numpy as np
import xxhash

from tests.llm.rows import ODD, documents, prose
from tillcast.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or [b" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, reach=2):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= reach and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_groups_against_all_pairs(spark):
    texts = ODD + [prose(k, 80) for k in range(40)]
    texts += [prose(k, 80) + " end" * (k % 3) for k in range(40)]
    got = {r.doc_id: r for r in simhash.near_groups(documents(spark, texts), shard_size=8).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[k].fingerprint for k in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[k].component_id for k in range(len(texts))] == plain_groups(prints)


def test_tree_and_dense_sets_find_every_link():
    pick = np.random.default_rng(5)
    spread = pick.integers(0, 2**63, 1500, np.uint64)
    near = spread[:500] ^ (np.uint64(1) << pick.integers(0, 64, 500, np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 500, np.uint64))
    ball = spread[0] ^ np.bitwise_or.reduce(np.uint64(1) << pick.integers(0, 64, (900, 4), np.uint64), axis=1)
    prints = np.unique(np.concatenate([spread, near, ball]))
    x, y = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2)
    expected = simhash.roots(len(prints), x, y)
    found = list(simhash.near_pairs(prints, 2))
    got = simhash.roots(len(prints), np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found]))
    assert (got == expected).all()
    points, radii = simhash.plant(prints[::3], 5, 2)
    at, leaf = simhash.shards(prints, points, radii, 2)
    held = {}
    for k, shard in zip(at, leaf):
        held.setdefault(int(k), set()).add(int(shard))
    assert all(held[int(a)] & held[int(b)] for a, b in zip(x, y))


def test_empty_table(spark):
    assert simhash.near_groups(documents(spark, [])).count() == 0
