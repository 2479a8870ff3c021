"""Tests for NetCDF ingestion, from raw bytes to output tables. Valid and corrupt test files are generated here."""

from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridfold.functions.cells import Grid
from gridfold.plans.deliveries import raster_file_audit, raster_scan
from gridfold.plans.projections import projection_table_from_files
from gridfold.plans.weather import historical_table_from_files
from gridfold.schemas import FUTURE, HISTORICAL
from gridfold.sinks.outputs import Outputs
from gridfold.sources import rasters
from gridfold.sources.netcdf import UnreadableRasterError, open_raster
from gridfold.sources.rasters import decode_slabs, explode_slabs
from gridfold.streaming.weather import stream_raster_ingest
from tests.netcdf_writer import build_netcdf
from tests.support import NAN, assert_rows_equal, box, write_loose_files, write_tables

GRIDS = [
    ("weather", -4.0, 4.0, 1.0, 1.0, 4, 4, "EPSG:4326"),
    ("projection", -4.0, 4.0, 2.0, 2.0, 2, 2, "EPSG:4326"),
]
ZONES = [
    ("county", "01", "North", [[box(-4, 2, 0, 4)]]),
    ("blm", "02", "Nowhere", None),
]
JANUARY = date(1979, 1, 1)

PACKING_ATTRIBUTES = {
    "scale_factor": 0.5,
    "add_offset": 270.0,
    "_FillValue": np.int16(-9),
}
PRECIPITATION_NETCDF = build_netcdf(
    [1, 10, 3, 20], [28854, 28855.5], [3.5], [-3.5, -2.5]
)
FILES = {
    "weather/a/pr_1979.nc": PRECIPITATION_NETCDF,
    "weather/b/deep/pr-1979.nc": build_netcdf(
        [7, NAN], [28854, 28855], [2.5], [359.5], "f4", version=2, as_records=True
    ),
    "weather/a/tmmx_1979.nc": build_netcdf(
        [2, 4, 6, -9], [28854, 28855], [2.5, 3.5], [-3.5], "i2", **PACKING_ATTRIBUTES
    ),
    "weather/a/pet_1979.nc": build_netcdf([], [], [3.5], [-3.5], as_records=True),
    "weather/c/pr_1979.nc": PRECIPITATION_NETCDF[:-1],
    "weather/d/pr_1979.nc": b"",
    "weather/e/pr_1979.nc": b"\x89HDF\r\n",
    "weather/f/pr_1979.nc": build_netcdf([1], [0], [3.5], [-3.5], calendar="noleap"),
    "weather/derived/pr_1979.nc": PRECIPITATION_NETCDF,
    "weather/a/pr_1979.nc.aux.xml": b"<sidecar/>",
    "projections/a/M_s_r1_pr.nc": build_netcdf(
        [0.125], [14.5], [3], [-3], units="days since 2058-01-01 12:00:00"
    ),
    "projections/b/M_s_r1_pr.nc": build_netcdf(
        [0.0], [15], [3], [-1], units="days since 2058-1-1", calendar="gregorian"
    ),
    "projections/b/M_pr.nc": build_netcdf(
        [9], [15], [3], [-1], units="days since 2058-01-01"
    ),
}
UNREADABLE_FILES = [
    ("weather/c/pr_1979.nc", "cut_short"),
    ("weather/d/pr_1979.nc", "other_format"),
    ("weather/e/pr_1979.nc", "other_format"),
    ("weather/f/pr_1979.nc", "other_calendar"),
]
EXPECTED_NORTH_ROWS = [
    ("county", "North", "01", "pr", JANUARY, 17.0),
    ("county", "North", "01", "tmmx", JANUARY, 272.0),
]


@pytest.fixture
def data_dir(tmp_path):
    inbox_rows = [
        (path, datetime(2021, 1, 1), content) for path, content in FILES.items()
    ]
    return write_tables(tmp_path, grids=GRIDS, zones=ZONES, inbox_files=inbox_rows)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    shape=st.tuples(*[st.integers(1, 4)] * 3),
    dtype=st.sampled_from(["i1", "i2", "i4", "f4", "f8"]),
    version=st.sampled_from([1, 2]),
    as_records=st.booleans(),
)
def test_netcdf_round_trips_for_all_layouts(shape, dtype, version, as_records):
    values = np.arange(np.prod(shape)).reshape(shape) - 9
    raster = open_raster(
        build_netcdf(values, *map(range, shape), dtype, version, as_records)
    )
    assert np.array_equal(raster.data.unpack(), values)
    assert raster.dates == [date(1900, 1, day + 1) for day in range(shape[0])]


@pytest.mark.parametrize("as_records", [False, True])
def test_detects_truncation_at_any_offset(as_records):
    content = build_netcdf(
        range(6), [0, 1], [0], [0, 1, 2], "i2", as_records=as_records
    )
    for length in range(4, len(content)):
        with pytest.raises(UnreadableRasterError, match="cut_short"):
            open_raster(content[:length])


@pytest.mark.filterwarnings("ignore:overflow")
def test_corrupt_bytes_raise_only_unreadable_raster_error():
    content = FILES["weather/a/tmmx_1979.nc"]
    for offset in range(len(content)):
        for byte in (0, 1, 2, 0x7F, 0xFF):
            try:
                raster = open_raster(
                    content[:offset] + bytes([byte]) + content[offset + 1 :]
                )
            except UnreadableRasterError:
                continue
            assert raster.data.unpack().shape == (
                len(raster.dates),
                len(raster.latitudes),
                len(raster.longitudes),
            )


def test_splitting_large_layer_into_slabs_preserves_all_cells(spark):
    content = build_netcdf(
        range(70 * 5 * 3), range(70), [4.5, 3.5, 2.5, 1.5, 0.5], [0.5, 1.5, 2.5]
    )
    slabs_df = decode_slabs(
        spark.createDataFrame(
            [("weather/pr_1900.nc", content)], "path string, content binary"
        ),
        6,
    )
    assert slabs_df.selectExpr("max(size(values))").first()[0] == 6
    cells_df = explode_slabs(
        slabs_df, [Grid("weather", 0.0, 5.0, 1.0, 1.0, 3, 5)]
    ).select("layer", "cy", "cx", "value")
    assert_rows_equal(
        cells_df, [(n // 15 + 1, n // 3 % 5, n % 3, float(n)) for n in range(1050)]
    )


def test_axes_are_resolved_by_name_not_position():
    content = build_netcdf(range(6), [0], [10, 20], [1, 2, 3])
    raster = open_raster(
        content.replace(b"lat", b"???").replace(b"lon", b"lat").replace(b"???", b"lon")
    )
    assert (raster.latitudes.tolist(), raster.longitudes.tolist()) == (
        [1, 2, 3],
        [10, 20],
    )
    assert raster.data.unpack(0, slice(1, 3)).tolist() == [[1, 4], [2, 5]]
    with pytest.raises(UnreadableRasterError, match="other_layout"):
        open_raster(content.replace(b"lat", b"row"))


def test_split_reads_of_loose_files_match_packed_files(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(rasters, "SHARE_BYTES", 100)
    write_loose_files(tmp_path / "loose", FILES)
    loose_dir = write_tables(tmp_path / "loose", grids=GRIDS)
    for job in (raster_scan, raster_file_audit):
        assert_rows_equal(job(spark, loose_dir), job(spark, data_dir))


def test_audit_reports_status_and_coverage_per_file(spark, data_dir):
    january_second = date(1979, 1, 2)
    mid_january = date(2058, 1, 16)
    assert_rows_equal(
        raster_file_audit(spark, data_dir),
        [
            ("weather/a/pr_1979.nc", "ok", 2, 2, JANUARY, january_second, 0),
            ("weather/b/deep/pr-1979.nc", "ok", 2, 1, JANUARY, january_second, 1),
            ("weather/a/tmmx_1979.nc", "ok", 2, 2, JANUARY, january_second, 1),
            ("weather/a/pet_1979.nc", "ok", 0, 1, None, None, 0),
            *(
                (path, "ok", 1, 1, mid_january, mid_january, 0)
                for path in FILES
                if path.startswith("projections")
            ),
            *(
                (path, reason, None, None, None, None, None)
                for path, reason in UNREADABLE_FILES
            ),
        ],
    )


def test_scan_indexes_and_unpacks_cells_idempotently(spark, data_dir, out_dir):
    raster_scan(spark, data_dir, out_dir)
    cells_df = raster_scan(spark, data_dir, out_dir)
    assert cells_df.count() == 13
    assert_rows_equal(
        cells_df.filter("layer = 2 OR path LIKE 'projections/a/%'").drop("path"),
        [
            ("weather", 2, date(1979, 1, 2), 0, 0, 3.0),
            ("weather", 2, date(1979, 1, 2), 1, 0, 20.0),
            ("weather", 2, date(1979, 1, 2), 3, 1, None),
            ("weather", 2, date(1979, 1, 2), 0, 1, 273.0),
            ("weather", 2, date(1979, 1, 2), 0, 0, None),
            ("projection", 1, date(2058, 1, 16), 0, 0, 0.125),
        ],
    )
    assert_rows_equal(
        Outputs(spark, out_dir).table("reports/unreadable_rasters").read(),
        UNREADABLE_FILES,
    )


def test_loads_weather_files_into_historical_tables(spark, data_dir, out_dir):
    expected = EXPECTED_NORTH_ROWS + [
        ("blm", "Nowhere", "02", variable, JANUARY, None) for variable in ("pr", "tmmx")
    ]
    assert_rows_equal(historical_table_from_files(spark, data_dir, out_dir), expected)
    outputs = Outputs(spark, out_dir)
    assert_rows_equal(outputs.series(HISTORICAL).read(), expected)
    assert_rows_equal(
        outputs.table("reports/weather_unreadable_files").read(), UNREADABLE_FILES
    )
    assert list(outputs.csv("historical").folders()) == [
        "blm_historical",
        "county_historical",
    ]


def test_aggregates_across_tiles_of_same_model_run(spark, data_dir, out_dir):
    day = date(2058, 1, 16)
    result_df = projection_table_from_files(spark, data_dir, out_dir)
    assert_rows_equal(
        result_df, [("county", "M", "s", "r1", "pr", "North", day, 0.062, "01")]
    )
    outputs = Outputs(spark, out_dir)
    assert_rows_equal(
        outputs.series(FUTURE).read("county"),
        [("county", "North", "01", "M", "s", "pr", day, 0.062)],
    )
    assert_rows_equal(
        outputs.table("reports/projection_misnamed_files").read(),
        [("projections/b/M_pr.nc",)],
    )


def test_stream_ingests_each_loose_file_exactly_once(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, grids=GRIDS, zones=ZONES)
    write_loose_files(tmp_path, FILES)
    assert_rows_equal(
        stream_raster_ingest(spark, data_dir, out_dir), EXPECTED_NORTH_ROWS
    )

    write_loose_files(
        tmp_path,
        {"weather/late one/pr_1979.nc": build_netcdf([NAN], [28860], [3.5], [-2.5])},
    )
    assert_rows_equal(
        stream_raster_ingest(spark, data_dir, out_dir),
        [(*EXPECTED_NORTH_ROWS[0][:-1], 4.0), EXPECTED_NORTH_ROWS[1]],
    )
    outputs = Outputs(spark, out_dir)
    cells_per_file = dict(
        outputs.table("ingested_cells").read().groupBy("path").count().collect()
    )
    assert sorted(cells_per_file.values()) == [1, 2, 4, 4]
    assert "weather/late one/pr_1979.nc" in cells_per_file
    assert_rows_equal(
        outputs.table("reports/unreadable_deliveries").read(), UNREADABLE_FILES
    )

    write_tables(
        tmp_path,
        inbox_files=[
            ("weather/a/pr_1979.nc", datetime(2021, 1, 1), PRECIPITATION_NETCDF)
        ],
    )
    assert_rows_equal(
        stream_raster_ingest(spark, data_dir, out_dir),
        [(*EXPECTED_NORTH_ROWS[0][:-1], 4.0), EXPECTED_NORTH_ROWS[1]],
    )


def test_stream_quarantines_all_unreadable_packed_files(spark, data_dir, out_dir):
    assert_rows_equal(
        stream_raster_ingest(spark, data_dir, out_dir), EXPECTED_NORTH_ROWS
    )
    assert_rows_equal(
        Outputs(spark, out_dir).table("reports/unreadable_deliveries").read(),
        UNREADABLE_FILES,
    )


def test_stream_matches_batch_on_sample_data(spark, sample_dir):
    stream_df = stream_raster_ingest(spark, sample_dir)
    batch_df = historical_table_from_files(spark, sample_dir)
    assert not stream_df.isEmpty()
    assert_rows_equal(stream_df.dropna(subset="value"), batch_df.dropna(subset="value"))
