"""HTML card extraction, next links, URL rules and link-graph walks on built pages."""

from collections import deque
from estately.operators.graph import cycle_lengths, reach

# Markup below is made up for the tests, following the two card layouts.
TOP = (
    '<div class="listtop-params">'
    '<div class="listtop-item-address"><i>Лозенец, София</i></div>'
    '<div class="ads-param-title">Цена:</div>'
    '<div class="ads-params-cell"><span class="ads-params-single"><b>125 000 €</b></span></div>'
    '</div>'
)
VIP = (
    '<div class="listvip-params">'
    '<div class="listvip-item-address"><i>Център, София</i></div>'
    '<span class="ads-params-multi" title="Цена"><span style="white-space: nowrap">98 000 €</span></span>'
    '<span class="ads-params-multi" title="Квадратура">64 кв.м</span>'
    '</div>'
)


def _bfs(edges, start, stored):
    dist = {start: 0} if start in stored else {}
    q = deque(dist)
    while q:
        u = q.popleft()
        for a, b in edges:
            if a == u and b in stored and b not in dist:
                dist[b] = dist[u] + 1
                q.append(b)
    return dist


def test_reach_matches_brute_force(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "x"), ("b", "e"), ("e", "f"), ("q", "r")]
    stored = {"a", "b", "c", "d", "e", "f", "q", "r"}
    seeds = spark.createDataFrame([(1, "a"), (2, "e"), (3, "zz")], "g int, node string")
    e = spark.createDataFrame(edges, "src string, dst string")
    s = spark.createDataFrame([(n,) for n in stored], "node string")
    got = {(r["g"], r["node"]): r["depth"] for r in reach(seeds, e, s, ["g"]).collect()}
    want = {}
    for g, start in [(1, "a"), (2, "e"), (3, "zz")]:
        for n, d in _bfs(edges, start, stored).items():
            want[(g, n)] = d
    assert got == want


def _shortest_cycles(edges):
    nodes = {x for e in edges for x in e}
    out = {}
    for n in nodes:
        dist, q = {}, deque([(n, 0)])
        seen = set()
        while q:
            u, d = q.popleft()
            for a, b in set(edges):
                if a == u:
                    if b == n and n not in out:
                        out[n] = d + 1
                    if b not in seen:
                        seen.add(b)
                        q.append((b, d + 1))
    return out


def test_cycles_simple_and_branching(spark):
    simple = [("1", "2"), ("2", "3"), ("3", "1"), ("4", "4"), ("5", "1"), ("6", "7")]
    got = {r["node"]: r["cycle_length"] for r in
           cycle_lengths(spark.createDataFrame(simple, "src string, dst string")).collect()}
    assert got == _shortest_cycles(simple) == {"1": 3, "2": 3, "3": 3, "4": 1}
    branching = simple + [("2", "1"), ("3", "8")]
    got = {r["node"]: r["cycle_length"] for r in
           cycle_lengths(spark.createDataFrame(branching, "src string, dst string")).collect()}
    assert got == _shortest_cycles(branching)
