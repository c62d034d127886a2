import math
import xml.etree.ElementTree as ET

import pytest

from laneway.plans import paths, routes

R = 6378137.0


def hav(lng1, lat1, lng2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, a)))


def parse_paths(xml):
    root = ET.fromstring(xml.encode("utf-8"))
    if (root.findtext("status") or "").strip() != "1":
        return []
    out = []
    for path in root.findall("./route/paths/path"):
        seen, pts = set(), []
        for step in path.findall("./steps/step"):
            poly = step.find("polyline")
            if poly is None or poly.text is None:
                continue
            for p in poly.text.split(";"):
                if p and p not in seen:
                    seen.add(p)
                    pts.append(p)
        out.append(pts)
    return out


@pytest.fixture(scope="module")
def raw(spark, sf_mid):
    return paths.responses(spark, sf_mid).collect()


def test_polylines_match_python_parse(spark, sf_mid, raw):
    got = {(r.trip_id, r.requested_at, r.path_index): [(p.lng, p.lat) for p in r.points]
           for r in paths.extract_route_polylines(spark, sf_mid).collect()}
    want = {}
    for r in raw:
        for i, pts in enumerate(parse_paths(r.response_xml)):
            want[(r.trip_id, r.requested_at, i)] = [tuple(float(x) for x in p.split(",")) for p in pts]
    assert got == want and len(want) > 0


def test_segment_profile_and_overlap(spark, sf_mid, raw):
    prof = {(r.trip_id, r.requested_at, r.path_index): r for r in paths.route_segment_profile(spark, sf_mid).collect()}
    over = {(r.trip_id, r.requested_at, r.path_index): r.share for r in paths.route_alternative_overlap(spark, sf_mid).collect()}
    for r in raw:
        alts = [[tuple(float(x) for x in p.split(",")) for p in pts] for pts in parse_paths(r.response_xml)]
        for i, pts in enumerate(alts):
            segs = [hav(*a, *b) for a, b in zip(pts, pts[1:])]
            got = prof[(r.trip_id, r.requested_at, i)]
            assert got.n_segments == len(segs)
            assert got.longest_m == pytest.approx(sorted(segs, reverse=True)[:5])
            if segs:
                assert got.share_over_200m == pytest.approx(sum(s > 200 for s in segs) / len(segs))
            common = set(pts).intersection(*[set(a) for a in alts])
            assert over[(r.trip_id, r.requested_at, i)] == pytest.approx(sum(p in common for p in pts) / len(pts))


def test_grid_join_equals_brute_force(spark, sf_mid, raw):
    latest = {}
    for r in raw:
        alts = parse_paths(r.response_xml)
        if alts and (r.trip_id not in latest or r.requested_at > latest[r.trip_id][0]):
            latest[r.trip_id] = (r.requested_at, alts)
    areas = [(a.id, a.lng, a.lat) for a in spark.read.parquet(f"{sf_mid}/service_areas.parquet").collect()
             if a.lng is not None and a.lat is not None]
    want = {}
    for trip, (_, alts) in latest.items():
        for i, pts in enumerate(alts):
            for sid, slng, slat in areas:
                d = min(hav(*(float(x) for x in p.split(",")), slng, slat) for p in pts)
                if d < 10000:
                    want[(trip, i, sid)] = d
    got = {(r.trip_id, r.path_index, r.service_area_id): r.min_distance_m
           for r in paths.service_areas_near_routes(spark, sf_mid).collect()}
    assert set(got) == set(want) and len(want) > 0
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_route_lines(spark, sf_mid):
    lines = paths.build_route_lines(spark, sf_mid).collect()
    coords = routes.route_endpoint_coordinates(spark, sf_mid).collect()
    assert 0 < len(lines) <= len(coords)
    assert all(r.serviceIds == "" and r.lineId == f"{r.stationId1}_{r.stationId2}" for r in lines)
    with_sa = paths.route_lines_with_service_areas(spark, sf_mid).collect()
    assert sorted((r.lineId, r.points) for r in with_sa) == sorted((r.lineId, r.points) for r in lines)
    for r in with_sa:
        ids = [int(x) for x in r.serviceIds.split(";")] if r.serviceIds else []
        assert ids == sorted(ids)


def test_tokenize_steps(spark, sf_mid):
    rows = paths.tokenize_step_instructions(spark, sf_mid).collect()
    assert rows and all(all(t == t.lower() for t in r.word_tokens) for r in rows)
    assert all("" not in r.word_tokens for r in rows)


def test_areas_per_line_and_lines_per_area(spark, sf_mid):
    with_sa = paths.route_lines_with_service_areas(spark, sf_mid).collect()
    counts = paths.route_line_service_area_counts(spark, sf_mid).collect()
    assert sorted((r.lineId, r.n_service_areas) for r in counts) == \
        sorted((r.lineId, len(r.serviceIds.split(";")) if r.serviceIds else 0) for r in with_sa)
    assert any(r.n_service_areas for r in counts)

    trips = {r.id: r.trips for r in spark.read.parquet(f"{sf_mid}/route_freq.parquet").collect()}
    lines = {}
    for r in with_sa:
        lines.setdefault((r.lineId, r.points), set()).update(r.serviceIds.split(";"))
    want = {}
    points = {r.id: ";".join(r["__pts"]) for r in paths.line_points(spark, sf_mid).collect()}
    for r in counts:
        for area in lines[(r.lineId, points[r.id])] - {""}:
            want.setdefault(int(area), set()).add(r.id)
    traffic = paths.service_area_traffic(spark, sf_mid).collect()
    located = spark.read.parquet(f"{sf_mid}/service_areas.parquet").where("lng is not null and lat is not null").count()
    assert len(traffic) == located
    assert {r.service_area_id: (r.routes, r.trips) for r in traffic if r.routes} == \
        {area: (len(ids), sum(trips[i] for i in ids)) for area, ids in want.items()}


def test_rest_gaps_equal_a_walk_along_each_line(spark, sf_mid):
    areas = [(a.lng, a.lat) for a in spark.read.parquet(f"{sf_mid}/service_areas.parquet").collect() if a.lng is not None and a.lat is not None]
    lines = {r.id: [tuple(map(float, p.split(","))) for p in r["__pts"]] for r in paths.line_points(spark, sf_mid).collect()}
    got = paths.route_rest_gaps(spark, sf_mid).collect()
    located = {r.id for r in paths.located_routes(spark, sf_mid).collect()}
    assert {r.id for r in got} == located & set(lines)
    for r in got:
        points, gaps, at = lines[r.id], [0.0], None
        for p in points:
            if any(hav(*p, *a) < 10_000 for a in areas):
                at = None
                continue
            if at is None:
                gaps.append(0.0)
            else:
                gaps[-1] += hav(*at, *p)
            at = p
        length = sum(hav(*a, *b) for a, b in zip(points, points[1:]))
        assert (r.length_m, r.unserved_m, r.longest_gap_m) == pytest.approx((length, sum(gaps), max(gaps)))
        assert r.longest_gap_m <= r.unserved_m <= r.length_m
    assert any(0 < r.longest_gap_m < r.unserved_m < r.length_m for r in got)


def test_unserved_stretches_of_short_lines(spark):
    from laneway.operators.routes import unserved_stretches
    a, b, c = (0.0, 0.0), (1.0, 0.0), (2.0, 0.0)
    df = spark.createDataFrame([(1, [a, b, c], None), (2, [a, b, c], [1]), (3, [a], None), (4, [a, b], [0, 1]), (5, [], None), (6, [a, b, c], [0, 0])],
                               "id int, points array<struct<lng:double,lat:double>>, served array<int>")
    degree = hav(*a, *b)
    got = {r.id: (r.length_m, r.unserved_m, r.longest_gap_m) for r in unserved_stretches(df).collect()}
    want = {1: (2, 2, 2), 2: (2, 0, 0), 3: (0, 0, 0), 4: (1, 0, 0), 5: (0, 0, 0), 6: (2, 1, 1)}
    assert got == {k: pytest.approx(tuple(degree * x for x in v)) for k, v in want.items()}


def test_places_across_longitude_180(spark):
    from laneway.operators.routes import places_near_routes
    points = spark.createDataFrame([(1, 179.98, 10.0), (2, -179.98, 10.0), (3, 0.0, 10.0)], "id int, lng double, lat double")
    places = spark.createDataFrame([(7, 179.97, 10.0), (8, -179.97, 10.0)], "place_id int, place_lng double, place_lat double")
    for radius in (6_000.0, 10_000.0, 47_000.0):
        got = {(r.id, r.place_id) for r in places_near_routes(points, places, radius).collect()}
        assert got == {(1, 7), (1, 8), (2, 7), (2, 8)}


def test_overlap_of_points_written_in_two_ways(spark):
    from laneway.operators.routes import route_overlap
    paths_ = [[(1.0, 2.0), (1.0, 2.0), (3.0, 4.0), (5.0, 6.0)], [(5.0, 6.0), (1.0, 2.0)]]
    df = spark.createDataFrame([(1, paths_)], "id int, paths array<array<struct<lng:double,lat:double>>>")
    assert {r.path_index: r.share for r in route_overlap(df, "paths").collect()} == {0: 0.75, 1: 1.0}
