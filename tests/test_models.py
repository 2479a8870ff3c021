"""Tests for fitted models, against NumPy reference implementations and held-out years."""

from datetime import date, datetime

import numpy as np
import pytest

from gridfold.plans.regions import climate_regions
from gridfold.plans.sql import prepend_views
from gridfold.plans.vegetation import (
    ndvi_from_weather,
    npp_from_cover,
    sensor_calibration,
)
from gridfold.sinks.outputs import Outputs
from tests.support import assert_rows_equal, connect_duckdb, read_rows, write_tables


def query_duckdb(data_dir, sql):
    return connect_duckdb(data_dir).sql(prepend_views(sql)).fetchall()


def k_means_cost(points, seed):
    centroids = points[
        np.random.default_rng(seed).choice(len(points), 5, replace=False)
    ]
    for _ in range(50):
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = squared_distances.argmin(axis=1)
        centroids = np.array(
            [points[labels == region].mean(axis=0) for region in np.unique(labels)]
        )
    return squared_distances.min(axis=1).sum()


def test_climate_regions_have_low_cost_and_are_independent_of_row_order(
    spark, sample_dir, tmp_path, out_dir
):
    profiles = query_duckdb(
        sample_dir,
        """SELECT zone_type, id, list(mean ORDER BY variable, month)
           FROM (SELECT zone_type, id, variable, month(date) AS month, avg(value) AS mean
                 FROM observed WHERE variable IN ('pr', 'tmmx') GROUP BY ALL)
           GROUP BY ALL HAVING count(*) = 24 ORDER BY ALL""",
    )
    points = np.array([profile for *_, profile in profiles])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    rows = sorted(climate_regions(spark, sample_dir, out_dir).collect())
    assert [row[:2] for row in rows] == [profile[:2] for profile in profiles]
    regions = np.array([row.region for row in rows])
    centroids = np.array(
        [points[regions == region].mean(axis=0) for region in range(5)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(regions)
    assert [row.distance for row in rows] == pytest.approx(distances.min(axis=1))
    best_cost = min(k_means_cost(points, seed) for seed in range(10))
    assert sum(row.distance**2 for row in rows) <= best_cost + 0.05 * points.size

    outputs = Outputs(spark, out_dir)
    assert_rows_equal(
        outputs.table("models/region_means").read(), enumerate(centroids.tolist())
    )
    assert outputs.table("models/region_scaling").read().count() == 24
    reversed_dir = write_tables(
        tmp_path, stored_historical=read_rows(sample_dir, "stored_historical")[::-1]
    )
    assert_rows_equal(climate_regions(spark, reversed_dir), rows)


@pytest.mark.parametrize("zones", [0, 1, 3])
def test_few_identical_zones_have_zero_distance_to_centroid(spark, tmp_path, zones):
    stored_rows = [
        ("huc", None, str(zone), variable, date(2000, month, 1), 0.1)
        for zone in range(zones)
        for variable in ("pr", "tmmx")
        for month in range(1, 13)
    ]
    regions_df = climate_regions(
        spark, write_tables(tmp_path, stored_historical=stored_rows)
    )
    assert_rows_equal(regions_df, [("huc", str(zone), 0, 0.0) for zone in range(zones)])


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    stored_rows = [
        ("huc", None, zone, variable, date(2000, month, 1), value)
        for zone, value in {"a": 1.0, "b": 2.0, "c": 1.0}.items()
        for variable in ("pr", "tmmx")
        for month in range(1, 13)
    ]
    a, b, c = sorted(
        climate_regions(
            spark, write_tables(tmp_path, stored_historical=stored_rows)
        ).collect()
    )
    assert a.region == c.region != b.region
    assert a.distance == b.distance == c.distance == 0


def test_ndvi_model_beats_baseline_without_test_set_leakage(
    spark, sample_dir, tmp_path, out_dir
):
    expected = query_duckdb(
        sample_dir,
        """SELECT zone_type, id, date, value, avg(value) FILTER (year(date) < 2016) OVER peers
           FROM observed WHERE variable = 'ndvi'
           WINDOW peers AS (PARTITION BY zone_type, id, month(date))
           QUALIFY year(date) >= 2016 AND count(*) FILTER (year(date) < 2016) OVER peers >= 3""",
    )
    result_df = ndvi_from_weather(spark, sample_dir, out_dir)
    assert_rows_equal(result_df.drop("predicted"), expected)
    assert (
        result_df.selectExpr(
            "sqrt(sum(pow(predicted - actual, 2)) / sum(pow(baseline - actual, 2)))"
        ).first()[0]
        < 0.7
    )
    assert (
        Outputs(spark, out_dir).table("models/ndvi_coefficients").read().count() == 12
    )

    stored_rows = read_rows(sample_dir, "stored_historical")
    for row in stored_rows:
        if (
            row["value"]
            and row["date"]
            and row["date"].year >= (2016 if row["variable"] == "ndvi" else 2018)
        ):
            row["value"] *= 3
    perturbed_df = ndvi_from_weather(
        spark, write_tables(tmp_path, stored_historical=stored_rows)
    )
    assert_rows_equal(
        *(
            df.filter("year(date) < 2018").drop("actual")
            for df in (perturbed_df, result_df)
        )
    )


@pytest.mark.parametrize(
    ("greenness", "expected"),
    [
        ([0.2, 0.3, 0.4, 0.9], [(0.9, 0.3, 0.3)]),
        ([0.1, 0.1, 0.1, 0.9], [(0.9, 0.1, 0.1)]),
        ([0.3, 0.4, 0.9], []),
    ],
)
def test_ndvi_prediction_falls_back_to_baseline_without_weather(
    spark, tmp_path, greenness, expected
):
    yearly_ndvi = enumerate(greenness, start=2017 - len(greenness))
    stored_rows = [
        ("huc", None, "1", "ndvi", date(year, 5, 1), value)
        for year, value in yearly_ndvi
    ]
    result_df = ndvi_from_weather(
        spark, write_tables(tmp_path, stored_historical=stored_rows)
    )
    assert_rows_equal(result_df.select("actual", "baseline", "predicted"), expected)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_npp_fit_matches_ordinary_least_squares(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    yearly_samples = query_duckdb(
        data_dir,
        """SELECT ts, list([1, c.afg, c.pfg, c.shr, c.tre, (n.afgnpp + n.pfgnpp + n.shrnpp + n.trenpp) * 0.0001])
           FROM rated_pixels AS c JOIN rated_pixels AS n USING (ts, grid_id, cx, cy)
           WHERE c.product = 'cover' AND n.product = 'npp' GROUP BY ts""",
    )
    expected = []
    for year_start, samples in yearly_samples:
        matrix = np.array(samples, float)
        matrix = matrix[~np.isnan(matrix).any(axis=1)]
        coefficients, (rss,), *_ = np.linalg.lstsq(matrix[:, :-1], matrix[:, -1])
        expected.append(
            (year_start, len(matrix), *coefficients, (rss / len(matrix)) ** 0.5)
        )
    assert_rows_equal(npp_from_cover(spark, data_dir), expected, tolerance=1e-8)


def test_rank_deficient_fit_returns_nulls(spark, tmp_path):
    cover_by_year = {
        2018: [(n, n * n, n % 3, 0.1) for n in range(30)],
        2019: [(n / 10, n * n, n % 3, 100 - n / 10 - n % 3) for n in range(30)],
        2020: [(n, n * n, n**3, n**4) for n in range(4)],
    }
    scenes, pixels = [], []
    for year, cells in cover_by_year.items():
        year_start = datetime(year, 1, 1)
        scenes += [
            (year, "cover", year_start, "fine", year_start),
            (-year, "npp", year_start, "fine", year_start),
        ]
        for cx, cover in enumerate(cells):
            bands = dict(
                zip(("afg", "pfg", "shr", "tre"), cover),
                afgnpp=cx,
                pfgnpp=1,
                shrnpp=1,
                trenpp=1,
            )
            pixels += [
                {"scene_id": scene_id, "cx": cx, "cy": 0, **bands}
                for scene_id in (year, -year)
            ]
    fits_df = npp_from_cover(
        spark, write_tables(tmp_path, scenes=scenes, scene_pixels=pixels)
    )
    assert_rows_equal(
        fits_df,
        [
            (datetime(year, 1, 1), len(cells), *[None] * 6)
            for year, cells in cover_by_year.items()
        ],
    )


def test_calibration_fit_is_null_for_zero_variance_sensor(spark, tmp_path):
    rows = [
        (
            f"huc_{sensor}.csv",
            "2020-06-01",
            str(zone),
            None,
            "NDVI",
            value,
            datetime(2021, 1, 1),
        )
        for zone in range(1, 4)
        for sensor, value in [("mod13", 1000.1)] + [("myd13", 0.1)] * zone
    ]
    calibration_df = sensor_calibration(
        spark, write_tables(tmp_path, observations=rows)
    )
    assert_rows_equal(calibration_df, [("huc", "ndvi", 3, None, None, 0.1, None)])
