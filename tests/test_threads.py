"""Reply trees on made-up links: chains, a missing parent, a self-reply and a cycle."""

from __future__ import annotations

from pyspark.sql import functions as F

from avis.plans.threads import reply_depths, subtree_totals

# key -> reply_to; made up for the test.
LINKS = {
    "a": None, "b": "a", "c": "b", "d": "c", "e": "d", "f": "e", "g": "f", "h": "g", "i": "h",
    "j": "a", "k": "gone",            # parent absent: k is a root
    "s": "s",                         # replies to itself
    "x": "y", "y": "z", "z": "x",     # a cycle
    "w": "x",                         # hangs below the cycle
}


def brute_depths():
    out = {}
    for k in LINKS:
        seen, node, depth = set(), k, 0
        while True:
            parent = LINKS[node]
            if parent is None or parent not in LINKS:
                out[k] = (depth, node)
                break
            if node in seen:
                out[k] = (None, None)
                break
            seen.add(node)
            node, depth = parent, depth + 1
    return out


def links_df(spark):
    rows = [(k, p if p in LINKS else None) for k, p in LINKS.items()]
    return spark.createDataFrame(rows, "row_key string, parent string")


def test_depths_match_brute_force(spark):
    got = {r.row_key: (r.depth, r.root_key) for r in reply_depths(links_df(spark)).collect()}
    assert got == brute_depths()


def test_subtree_sums_match_brute_force(spark):
    depths = brute_depths()
    rooted = [k for k, (d, _) in depths.items() if d is not None]
    links = links_df(spark).where(F.col("row_key").isin(rooted))
    own = spark.createDataFrame([(k, 1, int(k in "aeiou")) for k in rooted],
                                "row_key string, size long, vowels long")
    got = {r.row_key: (r.size, r.vowels) for r in subtree_totals(links, own, ["size", "vowels"]).collect()}

    def ancestors(k):
        node = k
        while node is not None:
            yield node
            parent = LINKS[node]
            node = parent if parent in LINKS else None

    want = {k: [0, 0] for k in rooted}
    for k in rooted:
        for a in ancestors(k):
            want[a][0] += 1
            want[a][1] += int(k in "aeiou")
    assert got == {k: tuple(v) for k, v in want.items()}
