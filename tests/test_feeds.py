import gzip

from laneway.plans import feeds, paths, routes
from laneway.session import unique_name

HEADER, RULER = "CP RKZ RKSJ CKZ CKSJ CX ZS ZZ VTNAME", " ".join(["--"] * 9)


def write_report(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(b"".join(line.encode("gbk") + b"\n" for line in lines)))


def test_report_folder_loads_each_file_once(spark, tmp_path):
    # Report lines made up for this test.
    first = [HEADER, RULER, "P1 甲 t1 乙 t2 1 2 300 货车", "P1 甲 t1 乙 t2 1 2 300 货车", "total 2", HEADER, "P2  a b\r c d 1 2 3 x"]
    write_report(tmp_path / "2024" / "march+ [1]%20" / "a.txt.gz", first)
    write_report(tmp_path / "2023" / "empty.txt.gz", [])
    name = unique_name("folder")
    want = [("2024/march+ [1]%20/a.txt.gz", *line.split(" ")) for line in first[2:4]] + \
        [("2024/march+ [1]%20/a.txt.gz", "P2", "a", "b\r", "c", "d", "1", "2", "3", "x")]

    loaded = feeds.load_report_folder(spark, str(tmp_path), name)
    assert loaded.columns == ["file_name", *HEADER.split(" ")]
    assert sorted(map(tuple, loaded.collect())) == sorted(want)
    assert [tuple(r) for r in spark.table(f"{name}_rejected").collect()] == [("2024/march+ [1]%20/a.txt.gz", "total 2", 2)]
    assert feeds.load_report_folder(spark, str(tmp_path), name).count() == len(want)

    write_report(tmp_path / "b.txt.gz", [HEADER, RULER, "P3 1 2 3 4 5 6 7 8"])
    again = feeds.load_report_folder(spark, str(tmp_path), name)
    assert again.count() == len(want) + 1 and again.where("file_name = 'b.txt.gz'").first().CP == "P3"


def test_place_feeds_bind_columns_by_name(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_bytes('id,station,province,lng,lat\n01," a,""b""\r\n\\c ",P,1.25,\n'.encode())
    (tmp_path / "csv" / "b.csv").write_bytes('lat,lng,station,id,province\n2.5,-3.0,"",02,Q\n'.encode())
    (tmp_path / "areas.json").write_text('{"lat":1.5,"name":"n\\n","id":7,"province_code":"R"}\n')
    got = feeds.load_place_feeds(spark, str(tmp_path / "csv"), str(tmp_path / "areas.json"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        ("service_area", "7", "n\n", "R", None, 1.5),
        ("station", "01", ' a,"b"\r\n\\c ', "P", 1.25, None), ("station", "02", "", "Q", -3.0, 2.5)]


def test_missing_lines_are_fetched_and_failures_do_not_stop_the_job(spark, sf_small):
    def open_fetcher():
        answered = []

        def fetch(origin, destination):
            answered.append(origin)
            if len(answered) == 1:
                raise OSError("no connection")
            return f"<r><status>1</status><route><paths><path><steps><step><polyline>{origin};{destination}</polyline></step></steps></path></paths></route></r>"
        return fetch

    table = unique_name("route_line")
    got = paths.fetch_missing_route_lines(spark, sf_small, open_fetcher, table).collect()
    fetched = [r for r in got if r.fetched]
    assert 0 < len(fetched) < len(got) and all(r.points is None for r in got if not r.fetched)
    assert sorted(r.lineId for r in spark.table(table).collect()) == sorted(r.lineId for r in fetched)
    ends = {(r.id, r.station_id1, r.station_id2): [(r.lng1, r.lat1), (r.lng2, r.lat2)] for r in routes.route_endpoint_coordinates(spark, sf_small).collect()}
    for r in fetched:
        assert list(map(tuple, r.points)) == list(dict.fromkeys(ends[(r.id, r.stationId1, r.stationId2)]))
