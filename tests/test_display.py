"""Map and chart layers against rows worked out by hand, and the published tiers of fifteen cities."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import functions as F

from marketseg.operators.kmeans import best_of_restarts, standardize
from marketseg.plans.boundaries import BoundaryMatching
from marketseg.plans.cities import summarize_segments
from marketseg.plans.layers import city_scatter, marker_layer

# City, median price of a square metre, mean net wage, published tier (0 is the cheapest).
PUBLISHED_TIERS = [
    ("bialystok", 9041.666667, 5962.96, 1),
    ("bydgoszcz", 7583.774250, 6082.73, 0),
    ("czestochowa", 6356.746829, 5637.76, 0),
    ("gdansk", 13229.623026, 7277.27, 2),
    ("gdynia", 11682.926829, 6479.41, 2),
    ("katowice", 7943.925234, 7237.11, 0),
    ("krakow", 15000.000000, 7527.92, 2),
    ("lodz", 7977.528090, 6207.67, 0),
    ("lublin", 9205.128205, 6125.39, 1),
    ("poznan", 10617.760618, 6836.45, 1),
    ("radom", 6323.777403, 5953.80, 0),
    ("rzeszow", 9975.241546, 6249.95, 1),
    ("szczecin", 8862.433862, 6512.16, 1),
    ("warszawa", 16765.791223, 7714.79, 2),
    ("wroclaw", 12400.000000, 6786.18, 2),
]

CITIES = "city string, tier int, segment string, median_unit_price double, median_wages_per_sqm double, mean_longitude double, mean_latitude double"
# Made-up cities.
CITY_ROWS = [("alfa", 0, "Affordable and local markets", 6000.5, 1.125, 19.5, 50.0), ("beta", 2, "Unaffordable metropolises", 15000.0, 2.0, 21.0, 52.25),
             ("gama", 0, "Affordable and local markets", 7000.5, 1.375, 18.0, 51.0)]


def test_published_city_tiers(spark):
    cities = spark.createDataFrame(PUBLISHED_TIERS, "city string, price double, wage double, tier int").withColumn("index", F.col("price") / F.col("wage"))
    scaled, _ = standardize(cities, ["price", "index"], ["z_price", "z_index"])
    fitted, winners = best_of_restarts(scaled, "city", ["z_price", "z_index"])
    key = (winners[()],)
    by_price = sorted(range(3), key=lambda cluster: fitted.centroids[key][cluster][0])
    found = {r.city: by_price.index(r.cluster) for r in fitted.assignments().where(F.col("run") == winners[()]).collect()}
    assert found == {city: tier for city, _, _, tier in PUBLISHED_TIERS}
    assert abs(fitted.total_inertia(key) - 4.057178) < 1e-4


def test_city_markers(spark):
    markers = {r.city: r for r in marker_layer(spark.createDataFrame(CITY_ROWS, CITIES)).collect()}
    alfa, beta = markers["alfa"], markers["beta"]
    assert (alfa.title, alfa.color, alfa.radius, alfa.size, alfa.price_text, alfa.index_text) == (
        "Alfa", "green", 6000.5 / 500, 6000.5 / 30, "6000 zł/m²", "1.12 pensji")
    assert (beta.color, beta.point.type, beta.point.coordinates, beta.index_text) == ("red", "Point", [21.0, 52.25], "2.00 pensji")


def test_city_scatter(spark):
    centroids = spark.createDataFrame([("Unaffordable metropolises", 2, 15000.0, 2.0)], "segment string, tier int, mean_unit_price double, mean_wages_per_sqm double")
    segmented = SimpleNamespace(table=lambda: spark.createDataFrame(CITY_ROWS[:2], CITIES), centroids_real=lambda: centroids)
    assert sorted(map(tuple, city_scatter(segmented).collect())) == [
        ("centroid", "Unaffordable metropolises", 2, 15000.0, 2.0, "#000000", None, None, None),
        ("city", "alfa", 0, 6000.5, 1.125, "#4daf4a", "Alfa", 6120.5, 1.125 + 0.015),
        ("city", "beta", 2, 15000.0, 2.0, "#e41a1c", "Beta", 15120.0, 2.0 + 0.015),
    ]


def test_segment_summaries(spark):
    found = {r.tier: r for r in summarize_segments(spark.createDataFrame(CITY_ROWS, CITIES)).collect()}
    assert (found[0].cities, found[0].mean_median_unit_price, found[0].mean_median_wages_per_sqm) == (["alfa", "gama"], 6500.5, 1.25)
    assert (found[2].cities, found[2].mean_median_unit_price) == (["beta"], 15000.0)


def test_boundary_texts_styles_and_report(spark):
    matching = BoundaryMatching.__new__(BoundaryMatching)
    matching.spark = spark
    # Made-up districts: one matched, one without any income figure for its area, one unmatched.
    matching.matches = spark.createDataFrame(
        [(1, "a", "exact", 0, "Cheap", 12.9, 50.125, 5000.5, 1000.25), (2, "b", "substring", 2, "Dear", 1000.0, 2.675, 7.0, float("inf")),
         (3, "c", "none", None, None, None, None, None, None)],
        "shape_id long, name string, match_kind string, tier int, segment string, transactions double, mean_area double, net_wage double, income_per_area double")
    texts = matching.tooltips().orderBy("shape_id").select("segment_text", "transactions_text", "area_text", "wage_text", "index_text").collect()
    assert list(map(tuple, texts)) == [
        ("Cheap", "12 szt.", "50.12 m²", "5000.50 zł netto", "1000.2 pkt (Dochód roczny / m² produktu)"),
        ("Dear", "1000 szt.", "2.67 m²", "7.00 zł netto", "inf pkt (Dochód roczny / m² produktu)"),
        ("Odrzucony (Płynność < 10 szt.)", "Brak danych", "Nie dotyczy", "Brak danych", "Nie dotyczy"),
    ]
    styles = matching.styles().orderBy("shape_id").select("fill_color", "fill_opacity", "weight", "outline_color").collect()
    assert list(map(tuple, styles)) == [("#4daf4a", 0.7, 1.2, "#2c3e50"), ("#e41a1c", 0.7, 1.2, "#2c3e50"), ("#d9d9d9", 0.3, 0.6, "#2c3e50")]
    assert sorted((r.kind, r.match_kind, r.shape_id, r.features) for r in matching.report().collect() if r.kind == "unmatched" or r.features) == [
        ("summary", "exact", None, 1), ("summary", "none", None, 1), ("summary", "substring", None, 1), ("unmatched", "none", 3, 1)]
