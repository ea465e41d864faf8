"""Readers of raw files: monthly snapshot CSVs and published statistics CSVs, built by the tests."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketseg.plans.offers import landing_rows
from marketseg.sources.boundaries import BOUNDARY_SCHEMA, parse_features, read_feature_collections
from marketseg.sources.snapshots import read_snapshot_csvs
from marketseg.sources.statistics import read_statistics_csv


def test_snapshot_csvs_align_by_name_and_skip_rentals(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    files = {
        "apartments_pl_2024_03.csv": "id,city,squareMeters,price\nA,radom,50.5,500000\nB,lodz,40,400000\n",
        # Same columns in another order, plus an unused one.
        "apartments_pl_2024_04.csv": "price,rooms,squareMeters,city,id\n610000,3,61,radom,A\n",
        "apartments_pl_rent_2024_04.csv": "id,city,squareMeters,price\nR,radom,50,3000\n",
        # The first file's layout again: both are read in one scan.
        "apartments_pl_2024_05.csv": "id,city,squareMeters,price\nC,lodz,35,350000\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    rows = read_snapshot_csvs(spark, [os.path.join(folder, n) for n in sorted(files)])
    got = sorted((r["file_name"], r["id"], r["city"], r["square_meters"], r["price"]) for r in rows.collect())
    assert got == [
        ("apartments_pl_2024_03.csv", "A", "radom", 50.5, 500000.0),
        ("apartments_pl_2024_03.csv", "B", "lodz", 40.0, 400000.0),
        ("apartments_pl_2024_04.csv", "A", "radom", 61.0, 610000.0),
        ("apartments_pl_2024_05.csv", "C", "lodz", 35.0, 350000.0),
    ]
    assert sorted((r["id"], r["row_no"]) for r in rows.collect()) == [("A", 1), ("A", 1), ("B", 2), ("C", 1)]
    dates = {r["id"] for r in landing_rows(rows).where(F.col("snapshot_date") == "2024-04-01").collect()}
    assert dates == {"A"}


def test_lines_are_numbered_across_the_parts_of_a_file(spark, tmp_path):
    paths = [f"{tmp_path}/apartments_pl_2024_0{month}.csv" for month in (1, 2)]
    for path in paths:
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("id,price\n" + "".join(f"{i},{i * 1000}\n" for i in range(1, 501)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = read_snapshot_csvs(spark, paths)
        assert rows.rdd.getNumPartitions() > 1
        got = rows.select("file_name", "row_no", "id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(got) == 1000 and all(r["row_no"] == int(r["id"]) for r in got)


def test_feature_collections(spark, tmp_path):
    # Made-up districts.
    features = [{"type": "Feature", "properties": {"nazwa": f"powiat {n}"}, "geometry": {"type": "Point", "coordinates": [19.123456789, 50.0]}} for n in "ab"]
    (tmp_path / "districts.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1))
    got = read_feature_collections(spark, f"{tmp_path}/districts.geojson").orderBy("feature_no").collect()
    assert [(r["source_file"], r["feature_no"], json.loads(r["feature"])) for r in got] == [("districts.geojson", i, f) for i, f in enumerate(features)]
    (tmp_path / "other.geojson").write_text("[1, 2]")
    with pytest.raises(Exception, match="not a feature collection"):
        read_feature_collections(spark, f"{tmp_path}/other.geojson").collect()


def test_statistics_csv_with_packed_header(spark):
    folder = tempfile.mkdtemp(prefix="stats-")
    path = os.path.join(folder, "wages.csv")
    # Invented units in the published layout: quoted ';' headers, decimal commas, trailing ';'.
    text = ('"Kod";"Nazwa";"ogółem;2024;[zł]";\n'
            '0000000;"KRAJ";8000,00;\n'
            '0100000;"PÓŁNOCNE";7900,50;\n'
            '0101000;"Powiat łąkowy";7100,25;\n'
            '0161000;"Powiat m. Łąka";10 250,75;\n')
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = read_statistics_csv(spark, path, "ogółem;2024;[zł]").collect()
    assert [(r["unit_code"], r["unit_name"], r["value_text"]) for r in rows] == [
        ("0000000", "KRAJ", "8000,00"), ("0100000", "PÓŁNOCNE", "7900,50"),
        ("0101000", "Powiat łąkowy", "7100,25"), ("0161000", "Powiat m. Łąka", "10 250,75"),
    ]


def test_boundary_features_parsed_with_counts(spark):
    # Made-up district features, including odd ones: no name, null geometry, broken text, a JSON array.
    texts = [
        '{"type":"Feature","properties":{"nazwa":"powiat łąkowy"},'
        '"geometry":{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]],[[0.2,0.2],[0.3,0.2],[0.2,0.2]]]}}',
        '{"type":"Feature","properties":{"nazwa":"Powiat m. Łąka "},"geometry":{"type":"MultiPolygon",'
        '"coordinates":[[[[0,0],[1,0],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]],[[5.1,5.1],[5.2,5.1],[5.1,5.1]]]]}}',
        '{"type":"Feature","properties":{},"geometry":null}',
        '{"type":"Feature","properties":{"nazwa":null},"geometry":{"type":"Polygon","coordinates":[]}}',
        '{"type":"Feature", broken',
        '[1, 2, 3]',
    ]
    rows = [(i, "shapes.json", i, t) for i, t in enumerate(texts)]
    got = parse_features(spark.createDataFrame(rows, BOUNDARY_SCHEMA)).orderBy("shape_id").collect()
    facts = [(r["is_feature"], r["name"], r["name_key"], r["geometry_type"], r["polygon_count"], r["vertex_count"])
             for r in got]
    assert facts == [
        (True, "powiat łąkowy", "łąkowy", "Polygon", 1, 7),
        (True, "Powiat m. Łąka ", "łąka", "MultiPolygon", 2, 10),
        (True, "", "", None, None, None),
        (True, "", "", "Polygon", 1, 0),
        (False, "", "", None, None, None),
        (False, "", "", None, None, None),
    ]
    assert got[2]["geometry"] is None
    assert json.loads(got[1]["geometry"]) == json.loads(texts[1])["geometry"]
