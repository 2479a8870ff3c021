"""Small synthetic input tables covering a wide range of edge cases and data quality issues."""

import random
from datetime import date, datetime, timedelta
from itertools import product
from pathlib import Path

from gridfold.catalog import PRODUCTS
from tests.support import NAN, box, ring, write_tables

LONG_NAME = "é" * 65
BANDS = sorted({band.lower() for spec in PRODUCTS for band in spec.bands})

GRIDS = [
    ("projection", 0.0, 4.0, 2.0, 2.0, 2, 2, "EPSG:4326"),
    ("weather", 0.0, 4.0, 1.0, 1.0, 4, 4, "EPSG:4326"),
    ("coarse", 0.0, 4.0, 1.125, 1.125, 3, 3, "EPSG:4326"),
    ("fine", 0.0, 4.0, 0.75, 0.75, 5, 4, "EPSG:4326"),
]

ZONES = [
    ("county", "001", "Twin", [[box(0, 0, 1.5, 4)]]),
    ("county", "002", "Twin", [[box(1.5, 1.5, 4, 4)[::-1]]]),
    ("county", "003", "Twin", [[ring((0.5, 0.5), (3.5, 0.5), (3.5, 3.5))]]),
    ("county", "004", None, None),
    ("huc", "001", ' Basin, "upper" ', [[box(-9, -9, 30, 9), box(1, 1, 2.25, 3)]]),
    ("huc", "09", LONG_NAME, [[box(0, 3, 1, 4)], [box(3, 0, 4, 1)]]),
    ("tribes", "o'neil", "é" * 64, [[ring((-1, 2), (2, -0.7), (5.3, 2), (2, 4.9))]]),
    ("tribes", "", "", []),
    ("blm", "tiny", "Tiny", [[box(2.125, 2.125, 2.375, 2.375)]]),
    ("blm", "away", "Away", [[box(-7, 1, -6, 2)]]),
    ("par/cel", "p1", "Of no known type", [[box(0, 0, 2, 2)]]),
]

RUN_PATHS = [
    "a/M-1_ssp245_r1_pr.nc",
    "b/M-1_ssp245_r1_pr.nc",
    "a/M-1_ssp245_r2_pr.nc",
    "a/M.2_ssp585_r1_tasmax.tif",
    f"a/{'M' * 65}_ssp585_r1_pr.nc",
    "a/M-1__r1_pr.nc",
    "a/M-1_ssp245_r1_pr_extra.nc",
    "a/derived/M-1_ssp245_r1_tasmax.nc",
    "a/M-1_ssp245_r1_tasmax.json",
]

WEATHER_PATHS = [
    "w/pr_2020.nc",
    "w/retry/pr--2021.nc",
    "etr_2020.nc",
    "w/pr/tmmx_2020.nc",
    "w/tmmn_2020.nc",
    "w/pet_2020.nc",
    "w/PR_2020.nc",
    "w/pr_2020.nc.tmp",
    "w/pr_2020.nc\n",
]

STAGED_NAMES = [
    "county_mod13.csv",
    "county_myd13.csv",
    "tribe_mod16.csv",
    "tribes_mod17.csv",
    "huc_npp.csv",
    "huc_preprocess.csv",
    "parcel_mod13.csv",
    "County_myd13.csv",
    "a_b_mod13.csv",
]


def write_edge_case_dataset(output_dir: Path) -> str:
    rng = random.Random(7)
    return write_tables(
        output_dir,
        grids=GRIDS,
        zones=ZONES,
        **_make_projection_tables(rng),
        weather_cells=_make_weather_rows(rng),
        **_make_image_tables(rng),
        observations=_make_observation_rows(rng),
        stored_historical=_make_stored_historical_rows(rng),
        stored_future=_make_stored_future_rows(rng),
        inbox_files=_make_inbox_rows(),
    )


def write_large_image_dataset(output_dir: Path) -> str:
    """Write a single-zone dataset with images large enough that sketches and samples cannot be exact."""
    rng = random.Random(8)
    start = datetime(2020, 6, 1)
    pixels = [
        {"scene_id": scene_id, "cx": cx, "cy": cy, "qa": rng.randrange(2)}
        | {"ndvi": rng.expovariate(1) * cy, "tre": rng.random() * cx}
        for scene_id, cx, cy in product(range(3), range(200), range(200))
    ]
    return write_tables(
        output_dir,
        grids=[("g", 0.0, 200.0, 1.0, 1.0, 200, 200, "EPSG:4326")],
        zones=[("huc", "09", "All", [[box(0, 0, 200, 200)]])],
        scenes=[
            (scene_id, name, start, "g", start)
            for scene_id, name in enumerate(["mod13", "mod13", "cover"])
        ],
        scene_pixels=pixels,
    )


def _value(
    rng: random.Random, low: int, high: int, missing_rate: float = 0.1
) -> float | None:
    return (
        rng.choice([None, NAN])
        if rng.random() < missing_rate
        else rng.randint(low * 4, high * 4) / 4
    )


def _make_projection_tables(rng: random.Random) -> dict:
    time_axis = [date(2058, 1, 15), None, date(2058, 3, 15), date(2058, 3, 15)]
    files = [
        (file_id, path, "projection", time_axis)
        for file_id, path in enumerate(RUN_PATHS)
    ]
    files += [
        (20, "c/M-3_s_r_pr.nc", None, time_axis),
        (21, "c/M-4_s_r_pr.nc", "weather", time_axis),
    ]
    files += [(22, "c/M-5_s_r_pr.nc", "projection", None)]
    cell_keys = product(
        [file[0] for file in files] + [99], range(6), range(-1, 3), range(3)
    )
    return {
        "projection_files": files,
        "projection_cells": [(*key, _value(rng, 0, 90, 0.3)) for key in cell_keys],
    }


def _make_weather_rows(rng: random.Random) -> list[tuple]:
    layers = [f"day={day}" for day in range(44189, 44201)] + [
        "x=44194.75",
        "crs",
        "day=NA",
        "a=b=44190",
        "day=441900",
    ]
    cells = [("weather", cx, cy) for cx in range(-1, 5) for cy in range(5)] + [
        ("coarse", 1, 1),
        ("nowhere", 0, 0),
    ]
    rows = []
    for path, layer in product(WEATHER_PATHS, layers):
        arrival_time = datetime(2020, 12, 27, 23, 30) + timedelta(
            days=rng.randrange(20)
        )
        low, high = (260, 320) if "tmm" in path else (0, 1)
        if rng.random() < 0.85:
            sampled_cells = [cell for cell in cells if rng.random() < 0.98]
            rows += [
                (path, layer, *cell, _value(rng, low, high, 0.02), arrival_time)
                for cell in sampled_cells
            ]
    return rows


def _make_image_tables(rng: random.Random) -> dict:
    start_times = [
        datetime(2020, 9, 6),
        datetime(2020, 9, 30, 23, 59, 59, 500_000),
        datetime(2021, 1, 1),
    ]
    scene_specs = [
        (name, start, "fine" if name in ("cover", "npp") else "coarse")
        for name in [spec.name for spec in PRODUCTS] + ["snow8"]
        for start in start_times
    ]
    scene_specs += [
        ("myd13", datetime(2020, 5, 1), "nowhere"),
        ("cover", datetime(2020, 5, 1), "weather"),
    ]
    scenes = [
        (2**33 + i, *scene, datetime(2021, 2, 1)) for i, scene in enumerate(scene_specs)
    ]
    pixels = [
        {
            "scene_id": scene_id,
            "cx": cx,
            "cy": cy,
            "qa": rng.choice([0, 0, 0, 0, 1, 2, 4, 8, 16, 32, 65532, None]),
        }
        | {band: _value(rng, 0, 2 if band == "ndvi" else 40) for band in BANDS}
        for scene_id, cx, cy in product(
            [scene[0] for scene in scenes[1:]] + [5], range(-1, 6), range(-1, 5)
        )
        if rng.random() < 0.9
    ]
    return {"scenes": scenes, "scene_pixels": pixels}


def _make_observation_rows(rng: random.Random) -> list[tuple]:
    valid_dates = [
        "2020-12-02T00:00:00",
        "2020-12-31",
        "2020-09-06T00:00:00Z",
        "2020-11-05",
        "2021-01-01T00:00:00",
    ]
    invalid_dates = ["2020-02-30", "2020-1-5", " 2020-12-02", "12/02/2020", None]
    bands = [
        "NDVI",
        "NDVI",
        "ndvi",
        "EVI",
        "ET",
        "et",
        "PET",
        "Pet",
        "mean",
        "afgNPP",
        "LTR",
        "TRE",
        " NDVI",
        None,
    ]
    zones = (
        [("001", "Twin")] * 6
        + [("002", "Twin")] * 4
        + [("001", "Renamed"), ("09", LONG_NAME), (None, None)]
    )
    rows = [
        (
            rng.choice(STAGED_NAMES),
            rng.choice(valid_dates * 4 + invalid_dates),
            *rng.choice(zones),
            rng.choice(bands),
        )
        + (_value(rng, 0, 9000), datetime(2021, 2, rng.randint(1, 3)))
        for _ in range(1500)
    ]
    arrival_time = datetime(2021, 1, 1)
    valid_batch = [
        ("blm_cover.csv", "2020-01-01", zone_id, "Tiny", "TRE", 5.0, arrival_time)
        for zone_id in ("tiny", None)
    ]
    already_stored_batch = [
        ("blm_mod13.csv", "2018-01-09", "tiny", "Tiny", "NDVI", 5.0, arrival_time)
    ]
    return rows + rows[:100] + valid_batch + already_stored_batch


def _make_stored_historical_rows(rng: random.Random) -> list[tuple]:
    zones = [
        ("county", "Twin", "001"),
        ("tribes", "Outdated", "o'neil"),
        ("huc", None, "gone"),
    ]
    rows = [
        (*zone, variable, date(year, month, 1), _value(rng, 0, 5, 0.02))
        for zone, variable in product(zones, ["pr", "etr", "tmmx", "ndvi"])
        for year, month in product([1989, 1990, *range(2003, 2022)], range(1, 13))
        if rng.random() < 0.99
    ]
    edge_case_rows = [
        ("tribes", "Outdated", "o'neil", variable, date(2018, month, 1), 1.5)
        for variable, month in product(
            ["NDVI", " ndvi", "", "xnpp", "tre", None], [1, 6]
        )
    ]
    edge_case_rows += [
        ("county", "Twin", "001", "pr", day, 2.0) for day in (date(2010, 5, 17), None)
    ]
    edge_case_rows += [
        ("blm", "Tiny", None, "tre", date(2020, 1, 1), 5.0),
        ("blm", "Tiny", "tiny", "ndvi", date(2018, 1, 1), None),
        ("par/cel", "a\r\nb", "p2", "ndvi", date(2018, 1, 1), 0.5),
        ("county", "a\r\nb", "004", "pr", None, 0.1 + 0.2),
    ]
    return rows + edge_case_rows + edge_case_rows + rows[:300]


def _make_stored_future_rows(rng: random.Random) -> list[tuple]:
    days_by_model = {"M-1": [15], "M.2": [1, 16], "M-3": [1], None: [1]}
    rows = [
        (
            "county",
            "Twin",
            zone_id,
            model,
            "ssp245",
            variable,
            date(year, month, day),
            _value(rng, 0, 1),
        )
        for zone_id, model, variable in product(
            ["001", "777", None], days_by_model, ["pr", "tasmax", "hurs"]
        )
        for year, month, day in product(
            [2014, 2015, 2034, 2035, 2040, 2058, 2070], [1, 3, 12], days_by_model[model]
        )
        if rng.random() < 0.9
    ]
    return rows + rows[:200]


def _make_inbox_rows() -> list[tuple]:
    paths = [f"weather/{path}" for path in WEATHER_PATHS] + [
        f"projections/{path}" for path in RUN_PATHS
    ]
    paths += [f"staged/{batch}/{name}" for batch in "ab" for name in STAGED_NAMES]
    paths += [
        "weather/_2020.nc",
        "weather/pr_2020_.nc",
        "projections/a_b_c_d",
        "other/pr_2020.nc",
    ]
    return [
        (path, datetime(2021, 1, 1), b"x" * (i % 5)) for i, path in enumerate(paths)
    ]
