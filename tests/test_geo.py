from txrisk.operators import geo


def _ranges(spark, rows):
    return spark.createDataFrame(rows, "lower_bound_ip_address double, upper_bound_ip_address double, country string")


def test_nested_ranges_and_fractions(spark):
    ranges = geo.clean_ip_ranges(_ranges(spark, [(10.0, 20.0, "A"), (30.0, 100.0, "B"), (40.0, 50.0, "C")]))
    ips = [9.0, 10.0, 20.0, 20.25, 35.0, 45.0, 60.0, None]
    df = spark.createDataFrame([(i, ip) for i, ip in enumerate(ips)], "id int, ip_address double")
    got = {r["id"]: r["country"] for r in geo.map_ip_to_country(df, ranges).collect()}
    assert [got[i] for i in range(len(ips))] == ["Unknown", "A", "A", "Unknown", "B", "C", "Unknown", "Unknown"]


def test_same_lower_bound_keeps_widest_then_smallest_country(spark):
    ranges = geo.clean_ip_ranges(_ranges(spark, [(10.0, 20.0, "Z"), (10.0, 30.0, "Y"), (10.0, 30.0, "X")]))
    df = spark.createDataFrame([(1, 25.0), (2, 15.0)], "id int, ip_address double")
    got = {r["id"]: r["country"] for r in geo.map_ip_to_country(df, ranges).collect()}
    assert got == {1: "X", 2: "X"}


def test_lookup_works_across_buckets_and_without_broadcast(spark):
    big = float(1 << 20)
    ranges = geo.clean_ip_ranges(_ranges(spark, [(0.0, 3 * big, "W"), (5 * big, 5 * big + 1, "V")]))
    df = spark.createDataFrame([(1, 2.5 * big), (2, 4 * big), (3, 5 * big + 0.5)], "id int, ip_address double")
    for limit in (10_000, 0):
        got = {r["id"]: r["country"] for r in geo.map_ip_to_country(df, ranges, max_broadcast_rows=limit).collect()}
        assert got == {1: "W", 2: "Unknown", 3: "V"}


def test_range_cleaning(spark):
    rows = [(None, 5.0, "A"), (float("nan"), 5.0, "A"), (-1.0, 5.0, "A"), (6.0, 5.0, "A"), (1.0, 4294967296.0, "A"),
            (1.0, 2.0, " nan"), (1.0, 2.0, "nan"), (3.0, 4.0, ""), (3.0, 4.0, None), (7.0, 8.0, "\tÖst ")]
    got = sorted(tuple(r) for r in geo.clean_ip_ranges(_ranges(spark, rows)).collect())
    assert got == [(1.0, 2.0, "Unknown"), (3.0, 4.0, "Unknown"), (7.0, 8.0, "Öst")]


def test_normalize_drops_invalid_addresses(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 1.9, 4294967295.0, 4294967296.0, None, float("nan")]],
                               "ip_address double")
    got = [(r[0], r[1]) for r in geo.normalize_ip(df).orderBy("ip_address").collect()]
    assert got == [(1.9, 1), (4294967295.0, 4294967295)]


def test_coverage_is_null_without_rows(spark):
    df = spark.createDataFrame([], "country string")
    assert geo.ip_coverage(df).collect()[0]["coverage_pct"] is None
