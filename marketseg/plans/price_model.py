"""How far wages explain flat prices: least-squares fits over all offers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.plans.cities import affordability_rows, city_net_wages
from marketseg.plans.offers import clean_offers, latest_offers
from marketseg.plans.tables import table_path
from marketseg.sources.snapshots import OFFER_COLUMNS, read_offer_table

TRAITS = ("rooms", "build_year", "centre_distance")
MODELS = {"wage": ("ln_net_wage",), "full": ("ln_net_wage", "ln_square_meters", *TRAITS)}


def price_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ln_price and all terms of the models, for each plausible offer that has them all."""
    rows = read_offer_table(spark, table_path(tables_dir, "offer_snapshots"), (*OFFER_COLUMNS, *TRAITS))
    offers = affordability_rows(clean_offers(latest_offers(rows, TRAITS), TRAITS), city_net_wages(spark, tables_dir))
    return offers.select(
        F.ln("unit_price").alias("ln_price"), F.ln("net_wage").alias("ln_net_wage"), F.ln("area").alias("ln_square_meters"),
        *(F.col(t).cast("double").alias(t) for t in TRAITS)).dropna()


def moments(rows: DataFrame, columns: list[str]) -> tuple[int, np.ndarray, np.ndarray]:
    """Rows, means, and sums of products of the deviations from the means, for double columns.

    Two aggregates over all rows; taking the means off first keeps the digits that large values such
    as years would cost.
    """
    first = rows.agg(F.count("*"), *(F.avg(c) for c in columns)).first()
    if not first[0]:
        return 0, np.zeros(len(columns)), np.zeros((len(columns), len(columns)))
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    off = [F.col(c) - F.lit(m) for c, m in zip(columns, first[1:])]
    sums, products = rows.agg(*(F.sum(off[i] * off[j]).alias(f"p{i}_{j}") for i, j in pairs)).first(), np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, sums):
        products[i, j] = products[j, i] = value
    return first[0], np.array(first[1:]), products


def least_squares(means: np.ndarray, products: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Intercept and coefficients that explain the first column by the others, and their R squared.

    Fails where the coefficients are not unique. R squared is None if the first column never varies.
    """
    scale = np.sqrt(np.diag(products))[1:]
    if not scale.all() or np.linalg.matrix_rank(products[1:, 1:] / np.outer(scale, scale), tol=1e-10) < len(scale):
        raise ValueError("the terms are constant or depend on each other, so their coefficients are not unique")
    slopes = np.linalg.solve(products[1:, 1:] / np.outer(scale, scale), products[1:, 0] / scale) / scale
    explained = float(slopes @ products[1:, 0])
    return np.array([means[0] - slopes @ means[1:], *slopes]), float(explained / products[0, 0]) if products[0, 0] else None


def wages_explain_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the unit price's logarithm on wages alone, and on wages with size, age and location."""
    columns = ["ln_price", *MODELS["full"]]
    offers = price_terms(spark, tables_dir).persist()
    n, means, products = moments(offers, columns)
    offers.unpersist()
    rows = []
    for model, terms in MODELS.items():
        at = [0, *(columns.index(t) for t in terms)]
        coefficients, r_squared = least_squares(means[at], products[np.ix_(at, at)])
        rows += [(model, term, float(c), r_squared, n) for term, c in zip(("intercept", *terms), coefficients)]
    return spark.createDataFrame(rows, "model string, term string, coefficient double, r_squared double, offers bigint")
