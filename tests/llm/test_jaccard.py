import random

import numpy as np
import pytest

from tests.llm.rows import ODD, documents, prose
from tillcast.llm import jaccard


def plain_groups(texts, words, percent):
    sets = []
    for t in texts:
        own = (t or "").encode().lower().split()
        sets.append({tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def edited(text, seed, changes):
    pick, own = random.Random(seed), text.split()
    for _ in range(changes):
        own[pick.randrange(len(own))] = f"new{pick.randrange(10**6)}"
    return " ".join(own)


@pytest.mark.parametrize("task_grams", [2_000_000, 1500])
def test_groups_against_all_pairs(spark, task_grams):
    texts = ODD + [prose(k, 5 + 3 * k) for k in range(40)]
    texts += [edited(prose(k, 5 + 3 * k), k, 1 + k % 3) for k in range(40)]
    # Many edits of one text: some pairs are linked, some are only connected, some stay alone.
    texts += [edited(prose(99, 120), k, k % 5) for k in range(120)]
    got = {r.doc_id: r for r in jaccard.jaccard_groups(documents(spark, texts), words=4, percent=85, task_grams=task_grams, pivots=5).collect()}
    sizes, group = plain_groups(texts, 4, 85)
    assert [got[k].n_shingles for k in range(len(texts))] == sizes
    assert [got[k].component_id for k in range(len(texts))] == group


def test_linked_sets_share_a_key():
    pick = np.random.default_rng(3)
    for percent in (80, 85):
        largest = jaccard.largest_sizes(percent, 20_000)
        for n in [*range(1, 40)] * 20 + [80, 200, 450] * 20 + [3000, 16_000]:
            common = pick.integers(0, 2**63, n, np.uint64)
            extra = int(n * (100 - percent) / percent)
            left = int(pick.integers(0, extra + 1))
            a, b = (np.unique(np.append(common, pick.integers(0, 2**63, k, np.uint64))) for k in (left, extra - left))
            own, other = (dict(zip(*jaccard.part_keys(g, percent, largest))) for g in (a, b))
            common = own.keys() & other.keys()
            assert common
            # Whatever order decides which keys are spared, one stays with both.
            order = {k: float(pick.random()) for k in own.keys() | other.keys()}
            assert kept(own, common, order) & kept(other, common, order)


def kept(keys, common, order):
    """The keys left when the first ones of each cut are spared; those that only this set has come last."""
    found = set()
    for cut in set(keys.values()):
        own = sorted((k for k, c in keys.items() if c == cut and k in common), key=order.get)
        found.update(own[int(cut) >> jaccard.CUT_BITS:])
    return found


def test_no_link_is_lost_when_another_component_grows_larger():
    pick = np.random.default_rng(5)
    for _ in range(60):
        # Only neighbours are linked, so that a single lost link shows.
        walk = [np.arange(k, k + 100, dtype=np.uint64) for k in range(0, 8 * int(pick.integers(3, 40)), 8)]
        order = pick.permutation(len(walk))
        sets = [walk[k] for k in order]
        step, jaccard.STEP = jaccard.STEP, 64 * 500
        try:
            root = jaccard.linked_rows(sets, np.ones(len(sets), bool), np.zeros(len(sets), int), 85)
            # Rows that other tasks ask may lie outside too: every link of an asked row counts.
            asked = pick.random(len(sets)) < 0.5
            part = jaccard.linked_rows(sets, asked, np.zeros(len(sets), int), 85, np.zeros(len(sets), bool))
        finally:
            jaccard.STEP = step
        assert (root == 0).all()
        place = np.argsort(order)
        for a, b in zip(place, place[1:]):
            assert part[a] == part[b] or not (asked[a] or asked[b])


def test_missing_identifiers_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "A b c d e"), (None, "x"), (7, None)], "doc_id long, text string")
    assert sorted(map(str, jaccard.jaccard_groups(docs).select("doc_id", "component_id").toLocalIterator())) == sorted(
        f"Row(doc_id={a}, component_id={b})" for a, b in [(None, 4), (4, 4), (None, None), (7, 7)])
    assert jaccard.jaccard_groups(docs.limit(0)).count() == 0
