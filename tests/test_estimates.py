"""Check that sketch-based and sampled estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from gridfold.plans.sql import prepend_views
from gridfold.plans.zonal_pixels import (
    clear_cell_counts,
    sampled_zonal_mean,
    zonal_pixel_quantiles,
)
from tests.odd_world import write_large_image_dataset
from tests.support import assert_rows_equal, connect_duckdb


@pytest.fixture(scope="module")
def wide_dir(spark, tmp_path_factory):
    return write_large_image_dataset(tmp_path_factory.mktemp("wide"))


@pytest.fixture(params=["odd_dir", "wide_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows):
    return {tuple(row[:4]): tuple(row[4:]) for row in rows}


def query_exact_results(data_dir, sql):
    return index_by_key(connect_duckdb(data_dir).sql(prepend_views(sql)).fetchall())


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    exact_results = query_exact_results(
        data_dir,
        """SELECT zone_type, id, scene_id, variable, list(value ORDER BY value)
           FROM usable_values JOIN held_cells USING (grid_id, cx, cy) GROUP BY ALL""",
    )
    estimates = index_by_key(zonal_pixel_quantiles(spark, data_dir).collect())
    assert estimates.keys() == exact_results.keys()
    for key, (pixel_count, *quantiles) in estimates.items():
        (values,) = exact_results[key]
        assert pixel_count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert (
                min(abs(rank - probability * pixel_count) for rank in ranks)
                <= 0.01 * pixel_count + 1
            )


def test_approx_distinct_clear_cell_counts_are_within_tolerance(spark, data_dir):
    exact_results = query_exact_results(
        data_dir,
        """SELECT zone_type, id, product, date_trunc('month', ts)::DATE, count(*), count(DISTINCT (grid_id, cx, cy))
           FROM rated_pixels JOIN held_cells USING (grid_id, cx, cy)
           WHERE passes AND product IN ('mod16', 'mod17', 'mod13', 'myd13') GROUP BY ALL""",
    )
    estimates = index_by_key(clear_cell_counts(spark, data_dir).collect())
    assert estimates.keys() == exact_results.keys()
    for key, (pixel_count, cell_count) in exact_results.items():
        assert estimates[key] == (pixel_count, pytest.approx(cell_count, rel=0.05))


def test_sampled_means_are_within_four_standard_errors(spark, data_dir):
    exact_results = query_exact_results(
        data_dir,
        """SELECT zone_type, id, scene_id, variable, count(value), avg(value), stddev_pop(value)
           FROM (SELECT * FROM zones, scenes JOIN product_bands USING (product) WHERE product IN ('cover', 'npp'))
           LEFT JOIN (SELECT * FROM usable_values JOIN held_cells USING (grid_id, cx, cy))
               USING (zone_type, id, scene_id, variable)
           GROUP BY ALL""",
    )
    estimates = index_by_key(sampled_zonal_mean(spark, data_dir).collect())
    assert estimates.keys() == exact_results.keys()
    for key, (population_size, mean, stddev) in exact_results.items():
        sample_size, estimate, standard_error = estimates[key]
        assert sample_size <= population_size
        assert (estimate is None, standard_error is None) == (
            sample_size < 1,
            sample_size < 2,
        )
        if population_size >= 500:
            assert 0.08 * population_size < sample_size < 0.12 * population_size
            assert standard_error == pytest.approx(stddev / sample_size**0.5, rel=0.1)
            assert abs(estimate - mean) <= 4 * standard_error


def test_sampling_is_independent_of_partitioning(spark, sample_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    assert_rows_equal(
        sampled_zonal_mean(other_session, sample_dir),
        sampled_zonal_mean(spark, sample_dir),
    )
