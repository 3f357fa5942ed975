"""Connected components and frequent product sets against brute force on small inputs built here."""

import datetime as dt
import itertools
import math

from shoplake.operators.baskets import frequent_product_sets, market_basket_pairs
from shoplake.operators.linking import connected_components, cross_tenant_customer_linking


def test_components_match_union_find(spark):
    edges = [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("d", "k3"), ("e", None), ("f", "k4"), ("g", "k4"),
             ("g", "k5"), ("h", "k5"), ("i", "k6"), ("a", "k6")]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "node string, key string")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for n, k in edges:
        find(n)
        if k:
            by_key.setdefault(k, []).append(n)
    for ns in by_key.values():
        for n in ns[1:]:
            a, b = find(ns[0]), find(n)
            parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    want = {n: min(ns) for ns in comps.values() for n in ns}
    assert got == want


def test_customer_linking_by_mobile_and_name(spark):
    # Made-up customers and phone numbers.
    rows = [("1", "Ram  Patil", "+91 55512 34567", "Takli", "5550000001"),
            ("9", "ram patil", None, "Takli ", "5550000002"),
            ("4", "Sita", "5551234567", "Zari", "5550000003"),
            ("5", "Other", None, None, "5550000001")]
    df = spark.createDataFrame([(*r, r[4], dt.date(2025, 1, 1)) for r in rows],
                               "customer_id string, name string, mobile string, village string, mobile_number string, "
                               "retailer_id string, entry_date date")
    got = {r.global_customer_id: (r.person_id, r.component_size) for r in cross_tenant_customer_linking(df).collect()}
    assert got == {"5550000001_1": ("5550000001_1", 3), "5550000002_9": ("5550000001_1", 3),
                   "5550000003_4": ("5550000001_1", 3), "5550000001_5": ("5550000001_5", 1)}


def test_frequent_sets_match_brute_force(spark):
    baskets = {("t1", str(b)): set(items) for b, items in enumerate(
        [["a", "b", "c"], ["a", "b"], ["a", "b", "c"], ["a", "c"], ["b", "c"], ["a", "b", "c", "d"], ["d"], ["a", "d"]])}
    baskets |= {("t2", str(b)): set(items) for b, items in enumerate([["x", "y"], ["x", "y"], ["x", "y"], ["x"]])}
    rows = [(t, b, p, dt.date(2025, 1, 1)) for (t, b), items in baskets.items() for p in items]
    items = spark.createDataFrame(rows, "mobile_number string, bill_id string, product_id string, entry_date date")
    got = {(r.tenant, tuple(r.items)): r.support for r in frequent_product_sets(items).collect()}
    want = {}
    for t in ("t1", "t2"):
        bs = [s for (tt, _), s in baskets.items() if tt == t]
        minsup = max(3, math.ceil(0.02 * len(bs)))
        universe = sorted(set().union(*bs))
        for k in range(2, len(universe) + 1):
            for combo in itertools.combinations(universe, k):
                sup = sum(1 for s in bs if set(combo) <= s)
                if sup >= minsup:
                    want[(t, combo)] = sup
    assert got == want
    pairs = {(r.tenant, r.product_a, r.product_b): r.n_bills for r in market_basket_pairs(items).collect()}
    assert pairs == {(t, c[0], c[1]): s for (t, c), s in want.items() if len(c) == 2}
