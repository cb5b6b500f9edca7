"""Bike trip jobs against DuckDB statements and brute-force graph searches in Python."""

import collections
import heapq

import pytest

from orchard.plans import bikes
from tests.conftest import check_against_sql, duck, odd_dir

CASES = [
    (bikes.bike_trip_parse, bikes.BIKE_TRIP_PARSE_SQL),
    (bikes.station_degrees, bikes.STATION_DEGREES_SQL),
    (bikes.station_pagerank, bikes.STATION_PAGERANK_SQL),
    (bikes.station_triangles, bikes.STATION_TRIANGLES_SQL),
    (bikes.trip_duration_outliers, bikes.TRIP_DURATION_OUTLIERS_SQL),
    (bikes.trip_duration_histogram, bikes.TRIP_DURATION_HISTOGRAM_SQL),
    (bikes.station_daily_trips, bikes.STATION_DAILY_TRIPS_SQL),
    (bikes.bike_cycle_motifs, bikes.BIKE_CYCLE_MOTIFS_SQL),
]


def folders(tiny):
    return [tiny] + ([odd_dir()] if odd_dir() else [])


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, tiny_dir, query, sql):
    for folder in folders(tiny_dir):
        check_against_sql(spark, query, sql, folder)


def _trips(folder):
    return duck(folder).execute(bikes.BIKE_TRIP_PARSE_SQL).df()


def _first_day_edges(t):
    day = t["start_time"].min().date()
    d = t[t["start_time"].dt.date == day]
    return list(zip(d["src"], d["dst"]))


def _reach(adj, s):
    seen, todo = {s}, [s]
    while todo:
        u = todo.pop()
        for v in adj.get(u, ()):
            if v not in seen:
                seen.add(v)
                todo.append(v)
    return seen


def test_components(spark, tiny_dir):
    for folder in folders(tiny_dir):
        edges = _first_day_edges(_trips(folder))
        und = collections.defaultdict(set)
        fwd = collections.defaultdict(set)
        verts = set()
        for a, b in edges:
            verts |= {a, b}
            und[a].add(b)
            und[b].add(a)
            fwd[a].add(b)
        want_w = {v: min(_reach(und, v)) for v in verts}
        got_w = {r.station: r.component for r in bikes.station_components(spark, folder).collect()}
        assert got_w == want_w
        reach = {v: _reach(fwd, v) for v in verts}
        want_s = {v: min(u for u in verts if v in reach[u] and u in reach[v]) for v in verts}
        got_s = {r.station: r.component for r in bikes.station_strong_components(spark, folder).collect()}
        assert got_s == want_s


def _simple_graph(t):
    und = collections.defaultdict(set)
    verts = set(t["src"]) | set(t["dst"])
    for a, b in zip(t["src"], t["dst"]):
        if a != b:
            und[a].add(b)
            und[b].add(a)
    return verts, und


def test_label_propagation(spark, tiny_dir):
    for folder in folders(tiny_dir):
        verts, und = _simple_graph(_trips(folder))
        labels = {v: v for v in verts}
        for _ in range(5):
            new = {}
            for v in verts:
                if und[v]:
                    c = collections.Counter(labels[u] for u in und[v])
                    top = max(c.values())
                    new[v] = min(lab for lab, n in c.items() if n == top)
                else:
                    new[v] = labels[v]
            labels = new
        got = {r.station: r.label for r in bikes.station_label_propagation(spark, folder).collect()}
        assert got == labels


def test_bfs_landmarks_and_costs(spark, tiny_dir):
    for folder in folders(tiny_dir):
        t = _trips(folder)
        verts = sorted(set(t["src"]) | set(t["dst"]))
        fwd = collections.defaultdict(set)
        weight = {}
        for a, b, d in zip(t["src"], t["dst"], t["duration_sec"]):
            if a != b:
                fwd[a].add(b)
                weight[(a, b)] = min(weight.get((a, b), d), d)

        def hops(s):
            dist, todo = {s: 0}, collections.deque([s])
            while todo:
                u = todo.popleft()
                for v in fwd[u]:
                    if v not in dist:
                        dist[v] = dist[u] + 1
                        todo.append(v)
            return dist
        start, end = verts[0], verts[-1]
        d = hops(start)
        paths = []
        if end in d and d[end] <= 2:
            def walk(p):
                if p[-1] == end:
                    paths.append(tuple(p))
                    return
                for v in fwd[p[-1]]:
                    if d.get(v) == len(p) and len(p) <= d[end]:
                        walk(p + [v])
            walk([start])
        got = {(r.hops, tuple(r.path)) for r in bikes.station_bfs(spark, folder).collect()}
        assert got == {(d[end], p) for p in paths if len(p) - 1 == d[end]}
        marks = verts[:3]
        want = {(v, m, h) for v in verts for m in marks for h in [hops(v).get(m)] if h is not None}
        got_l = {(r.station, r.landmark, r.hops) for r in bikes.landmark_hops(spark, folder).collect()}
        assert got_l == want
        best = {start: 0}
        heap = [(0, start)]
        while heap:
            c, u = heapq.heappop(heap)
            if c > best[u]:
                continue
            for v in fwd[u]:
                nc = c + weight[(u, v)]
                if nc < best.get(v, float("inf")):
                    best[v] = nc
                    heapq.heappush(heap, (nc, v))
        got_c = {r.station: r.cost for r in bikes.fastest_route(spark, folder).collect()}
        assert got_c == best
