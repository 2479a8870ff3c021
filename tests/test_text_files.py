"""Test CSV and GeoJSON ingestion against the standard library parsers. Edge-case and malformed files are synthetic."""

import csv
import json
import re
from collections import Counter
from datetime import date, datetime

import pytest

from gridfold.catalog import PRODUCTS, ZONE_TYPES
from gridfold.plans.bulk_loads import (
    future_bulk_load,
    historical_bulk_load,
    load_file_quarantine,
)
from gridfold.plans.deliveries import (
    file_manifest,
    flatten_features,
    observation_csv_scan,
)
from gridfold.plans.satellite import satellite_monthly_from_files
from gridfold.plans.zones import tribal_id_crosswalk, zone_scan
from gridfold.schemas import FUTURE, HISTORICAL
from gridfold.sinks.outputs import Outputs
from gridfold.sources import csv_files
from gridfold.sources.csv_files import LINES_PER_BLOCK
from tests.support import (
    assert_rows_equal,
    box,
    read_rows,
    write_loose_files,
    write_tables,
)

STAGED_COLUMNS = ["date", "id", "name", "variable", "value"]


def make_feature_collection(*features) -> str:
    feature_dicts = [
        {"type": "Feature", "properties": properties, "geometry": geometry}
        for properties, geometry in features
    ]
    return json.dumps(
        {"type": "FeatureCollection", "features": feature_dicts},
        ensure_ascii=False,
        indent=1,
    )


POLYGON = {
    "coordinates": [[[0, 0, 9], [1.5, 0, 9], [1e-7, 0.1 + 0.2, 9], [0, 0, 9]]],
    "type": "Polygon",
}
MULTI_POLYGON = {
    "type": "MultiPolygon",
    "coordinates": [[box(0, 0, 3, 3), box(1, 1, 2, 2)], [box(5, 5, 6, 6)]],
}
MULTI_LINE_STRING = {"type": "MultiLineString", "coordinates": [box(0, 0, 1, 1)]}
BASINS_GEOJSON = make_feature_collection(
    ({"id": "007", "name": " Á "}, POLYGON),
    ({"id": 17010101, "ID": "x"}, MULTI_POLYGON),
    (None, MULTI_LINE_STRING),
)
EDGE_CASE_FILES = {
    "zones/a/huc.geojson": BASINS_GEOJSON,
    "zones/cut/huc.geojson": BASINS_GEOJSON[:-1],
    "zones/more/huc.geojson": BASINS_GEOJSON + "}",
    "zones/twice/huc.geojson": BASINS_GEOJSON + BASINS_GEOJSON,
    "zones/quotes/huc.geojson": BASINS_GEOJSON.replace('"', "'"),
    "zones/empty/huc.geojson": "",
    "zones/none/blm.geojson": make_feature_collection(),
    "zones/a/b/huc.geojson": BASINS_GEOJSON,
    "zones/a/parcel.geojson": BASINS_GEOJSON,
    "zones/a/tribes.geojson": make_feature_collection(
        ({"id": "land_x_y", "name": "O'Neil's  ÎLE"}, POLYGON),
        ({"id": "land_same", "name": "Same"}, None),
        ({"id": "land_", "name": None}, {"type": "Point", "coordinates": [1, 2]}),
        ({"id": 5, "name": "Curly’s"}, POLYGON),
        ({"id": "a_token"}, POLYGON),
    ),
    "exports/a/tribe_mod16.geojson": make_feature_collection(
        ({"date": "2020-01-01", "id": 7, "ET": 12, "PET": "3.5", "acres": 1}, None),
        ({"id": "07", "name": "N", "et": 1, "PET": 1.5e-30}, POLYGON),
        ({"ET": True, "PET": [1]}, None),
        ({"ET": 0.1 + 0.2, "PET": "NaN"}, None),
        (None, None),
    ),
    "exports/a/huc_mod17.geojson": make_feature_collection(
        ({"mean": 2.5, "Gpp": 1}, None)
    ),
    "exports/cut/huc_mod17.geojson": make_feature_collection(({"mean": 2.5}, None))[
        :-9
    ],
    "exports/a/huc_snow8.geojson": BASINS_GEOJSON,
    "exports/a/huc_x_mod17.geojson": BASINS_GEOJSON,
    "staged/a/tribe_mod16.csv": (
        'note,"value",variable,name,id,date\r\n'
        'x,1e2,ET,"A, ""B""",007,2020-06-01\r\n\r\n'
        'x,cloudy,ET, padded ,"",2020-06-09\r\n'
        "x,NA,PET,NA,NA,2020-06-09,extra\r\n"
        "x,5"
    ),
    "staged/a/huc_mod16.csv": "date,ID,name,variable,value\n2020-06-01,1,n,ET,1\n",
    "staged/b/huc_mod16.csv": "",
    "staged/a/huc_preprocess.csv": "date,id,name,variable,value\n2020-06-01,1,n,ET,1\n",
    "load/sound/huc_historical.csv": (
        f'any header\r\n"{"é" * 63}""",01,pr,1979-01-01,NA\r\n\r\nNA,"",pr,,-1e-3\r\nNA,,pr,,\r\n'
    ),
    "load/stored/huc_historical.csv": "h\nn,02,pr,1979-01-01,1\nother,old,pr,1979-01-01,1\n",
    "load/stored/blm_historical.csv": "h\nn,old,pr,1979-01-01,1\n",
    "load/one/county_historical.csv": "h\nn,03,pr,1979-01-01,1\n",
    "load/other/county_historical.csv": "h\nm,03,pr,1979-01-01,2\nm,04,pr,1979-01-01,2",
    "load/faulty/huc_historical.csv": (
        "\nn,01,pr,1979-01-01,1\n \nn,05,pr,1979-01-01,1,\n"
        f"{'n' * 65},05,pr,bad,1\nn,05,pr,NA,x\nn,05,pr,1979-01-01, 1\n"
    ),
    "load/a/tribe_historical.csv": "h\nn,06,pr,1979-01-01,1\n",
    "load/a/tribes.csv": "h\nM,s,pr,n,2070-01-15,1.5,01\nM2,s,pr,n,2070-01-15,1.5,01\n",
    "load/b/tribes.csv": "h\nM,s,pr,n,2070-02-30,1.5,01\n",
    "load/c/blm.csv": "h\nM,s,pr,n,2070-01-15,1.5,01\nM,s,pr,m,2070-01-15,2,01\n",
}


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path):
    if request.param == "sample":
        return sample_dir
    return write_tables(
        tmp_path,
        inbox_files=[
            (path, datetime(2021, 1, 1), text.encode())
            for path, text in EDGE_CASE_FILES.items()
        ],
        zones=[
            ("tribes", zone_id, None, None) for zone_id in ("oneils--île", "x", "token")
        ]
        + [("huc", "same", None, None)],
        stored_historical=[
            ("huc", "n", "old", "pr", date(1979, 1, 1), 5.0),
            ("huc", "NA", None, "pr", None, None),
        ],
        stored_future=[],
    )


def files(data_dir, pattern):
    """Yield the path, regex capture groups and decoded text of each matching inbox file."""
    for file in read_rows(data_dir, "inbox_files"):
        if match := re.fullmatch(pattern, file["path"]):
            yield file["path"], *match.groups(), file["content"].decode()


def features(text):
    try:
        feature_dicts = json.loads(text)["features"]
    except ValueError:
        return []
    return [
        (position, feature["properties"] or {}, feature["geometry"] or {})
        for position, feature in enumerate(feature_dicts, 1)
    ]


def records(text):
    numbered_lines = enumerate(re.split(r"\r?\n", text), 1)
    return [
        (line_number, line, next(csv.reader([line])))
        for line_number, line in numbered_lines
        if line_number > 1 and line
    ]


def as_text(value):
    return None if value is None else str(value)


def parse_number(text):
    try:
        return float(text) if set(text or "x") <= set("0123456789+-.eE") else None
    except ValueError:
        return None


def outline(geometry):
    if geometry.get("type") not in ("Polygon", "MultiPolygon"):
        return None
    polygons = (
        [geometry["coordinates"]]
        if geometry["type"] == "Polygon"
        else geometry["coordinates"]
    )
    return [
        [[[float(x), float(y)] for x, y, *_ in ring] for ring in rings]
        for rings in polygons
    ]


def slug(name, apostrophes_to_remove):
    return name and name.lower().replace(" ", "-").replace(
        "'", "", apostrophes_to_remove
    )


def staged_rows(data_dir):
    for path, prefix, product, text in files(
        data_dir, r"staged/[^/]+/(county|huc|tribes?|blm)_([A-Za-z0-9]+)\.csv"
    ):
        header = next(csv.reader(text.splitlines()), [])
        if product != "preprocess" and set(STAGED_COLUMNS) <= set(header):
            for _, _, fields in records(text):
                *labels, value = map(
                    {n: f for n, f in zip(header, fields) if f not in ("", "NA")}.get,
                    STAGED_COLUMNS,
                )
                yield path, (
                    "tribes" if prefix == "tribe" else prefix
                ), product, *labels, parse_number(value)


def parse_load_files(data_dir, family):
    """Yield (path, line number, raw line, parsed row or rejection reason) for each record in a table family's files."""
    for path, zone_type, suffix, text in files(
        data_dir, r"load/[^/]+/([^/]*?)(_historical|)\.csv"
    ):
        if suffix == family.csv_suffix:
            for line_number, line, fields in records(text):
                yield path, line_number, line, parse_load_row(zone_type, fields, family)


def parse_load_row(zone_type, fields, family):
    row = {"zone_type": zone_type} | {
        name: field or None for name, field in zip(family.csv_columns, fields)
    }
    if zone_type not in ZONE_TYPES:
        return "unknown_zone_type"
    if len(fields) != len(family.csv_columns):
        return "field_count"
    if any(len(row[label] or "") > 64 for label in family.labels):
        return "long_label"
    try:
        parsed_date = row["date"] and date.fromisoformat(row["date"])
    except ValueError:
        return "bad_date"
    if row["value"] not in (None, "NA") and parse_number(row["value"]) is None:
        return "bad_value"
    return row | {"date": parsed_date, "value": parse_number(row["value"])}


def test_zone_scan(spark, data_dir, out_dir):
    expected, unreadable_files = [], []
    for path, zone_type, text in files(
        data_dir, r"zones/[^/]+/(county|huc|tribes|blm)\.geojson"
    ):
        if not features(text) and text != make_feature_collection():
            unreadable_files.append((path,))
        for position, properties, geometry in features(text):
            name = properties.get("name")
            zone_id = (
                slug(name, 1)
                if zone_type == "tribes"
                else as_text(properties.get("id"))
            )
            expected.append(
                (path, position, zone_type, zone_id, name, outline(geometry))
            )

    assert_rows_equal(zone_scan(spark, data_dir, out_dir), expected, tolerance=0)
    outputs = Outputs(spark, out_dir)
    assert_rows_equal(
        outputs.table("reports/unreadable_zone_files").read(), unreadable_files
    )
    incomplete_features = [
        row[:2] for row in expected if row[3] is None or row[5] is None
    ]
    assert_rows_equal(
        outputs.table("reports/incomplete_features").read().select("path", "position"),
        incomplete_features,
    )


def test_tribal_id_crosswalk(spark, data_dir):
    known_ids = {
        zone["id"]
        for zone in read_rows(data_dir, "zones")
        if zone["zone_type"] == "tribes"
    }
    expected = []
    for path, text in files(data_dir, r"zones/[^/]+/tribes\.geojson"):
        for position, properties, _ in features(text):
            name = properties.get("name")
            id_parts = str(properties.get("id")).split("_")
            candidate_ids = [
                slug(name, 1),
                slug(name, -1),
                id_parts[1] if len(id_parts) > 1 else None,
            ]
            matched_id = next(
                (zone_id for zone_id in candidate_ids if zone_id in known_ids), None
            )
            expected.append(
                (
                    path,
                    position,
                    name,
                    *candidate_ids,
                    matched_id,
                    None not in candidate_ids and len(set(candidate_ids)) == 1,
                )
            )
    assert_rows_equal(tribal_id_crosswalk(spark, data_dir), expected)


def test_flatten_features(spark, data_dir, out_dir):
    expected = [
        (path, position, "tribes" if prefix == "tribe" else prefix, product.name)
        + tuple(as_text(properties.get(label)) for label in ("date", "id", "name"))
        + (
            band,
            (
                float(properties[band])
                if type(properties.get(band)) in (int, float)
                else None
            ),
        )
        for product in PRODUCTS
        for path, prefix, text in files(
            data_dir, rf"exports/[^/]+/(county|huc|tribes?|blm)_{product.name}\.geojson"
        )
        for position, properties, _ in features(text)
        for band in (["mean"] if product.name == "mod17" else product.bands)
    ]
    assert_rows_equal(flatten_features(spark, data_dir, out_dir), expected, tolerance=0)
    expected_csv_rows = [(f"{row[2]}_{row[3]}", *row[4:]) for row in expected]
    assert_rows_equal(
        Outputs(spark, out_dir).csv("flattened").read(), expected_csv_rows, tolerance=0
    )


def test_observation_csv_scan(spark, data_dir):
    assert_rows_equal(
        observation_csv_scan(spark, data_dir), staged_rows(data_dir), tolerance=0
    )


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
def test_observation_csv_scan_reports_missing_columns_and_invalid_values(
    spark, data_dir, out_dir
):
    observation_csv_scan(spark, data_dir, out_dir)
    outputs = Outputs(spark, out_dir)
    missing_columns = [
        ("staged/a/huc_mod16.csv", ["id"]),
        ("staged/b/huc_mod16.csv", STAGED_COLUMNS),
    ]
    assert_rows_equal(
        outputs.table("reports/files_lacking_columns").read(), missing_columns
    )
    assert_rows_equal(
        outputs.table("reports/bad_values").read(),
        [("staged/a/tribe_mod16.csv", 4, "cloudy")],
    )


def test_load_file_quarantine(spark, data_dir):
    parsed_lines = [
        *parse_load_files(data_dir, FUTURE),
        *parse_load_files(data_dir, HISTORICAL),
    ]
    expected = [
        (path, line_number, row, line)
        for path, line_number, line, row in parsed_lines
        if isinstance(row, str)
    ]
    assert_rows_equal(load_file_quarantine(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("job", "family"), [(future_bulk_load, FUTURE), (historical_bulk_load, HISTORICAL)]
)
def test_bulk_load_is_atomic_per_file_and_idempotent(
    spark, data_dir, out_dir, job, family
):
    def get_key(row):
        return tuple(row[name] for name in family.key)

    parsed_lines = [
        (path, row) for path, _, _, row in parse_load_files(data_dir, family)
    ]
    stored_rows = read_rows(data_dir, f"stored_{family.name}")
    rejected_paths = {path for path, row in parsed_lines if isinstance(row, str)}
    valid_lines = [
        (path, row) for path, row in parsed_lines if path not in rejected_paths
    ]
    key_counts = Counter(get_key(row) for _, row in valid_lines) + Counter(
        map(get_key, stored_rows)
    )
    rejected_paths |= {
        path
        for path, row in valid_lines
        if None not in get_key(row) and key_counts[get_key(row)] > 1
    }
    inserted_rows = [
        tuple(row[name] for name in family.columns)
        for path, row in valid_lines
        if path not in rejected_paths
    ]
    assert inserted_rows and rejected_paths

    for _ in range(2):
        assert_rows_equal(job(spark, data_dir, out_dir), inserted_rows)
        outputs = Outputs(spark, out_dir)
        assert_rows_equal(
            outputs.series(family).read(),
            inserted_rows + [row.values() for row in stored_rows],
        )
        assert {
            row.path
            for row in outputs.table(f"reports/{family.name}_refused_files")
            .read()
            .collect()
        } == rejected_paths


def test_line_numbers_are_preserved_across_blocks(spark, tmp_path):
    bad_line_numbers = [
        2,
        LINES_PER_BLOCK,
        LINES_PER_BLOCK + 1,
        2 * LINES_PER_BLOCK + 1,
    ]
    lines = [
        "bad" if number in bad_line_numbers else "n,1,pr,,1"
        for number in range(1, bad_line_numbers[-1] + 1)
    ]
    inbox_rows = [
        ("load/a/huc_historical.csv", datetime(2021, 1, 1), "\n".join(lines).encode())
    ]
    quarantined_df = load_file_quarantine(
        spark, write_tables(tmp_path, inbox_files=inbox_rows)
    )
    assert_rows_equal(
        quarantined_df.select("line_number", "line"),
        [(number, "bad") for number in bad_line_numbers],
    )


def test_manifest_lists_loose_files(spark, tmp_path):
    path = tmp_path / "inbox" / "staged" / "a 100%" / "huc_mod13.csv"
    path.parent.mkdir(parents=True)
    path.write_text("abc")
    manifest_df = file_manifest(spark, str(tmp_path)).select(
        "path", "prefix", "product", "bytes"
    )
    assert_rows_equal(manifest_df, [("staged/a 100%/huc_mod13.csv", "huc", "mod13", 3)])


def test_manifest_combines_loose_and_packed_files_without_reading_loose_content(
    spark, tmp_path, capsys
):
    loose_files = {
        "weather/a/b/c/pr_1979.nc": b"",
        "staged/_new/_huc.csv": b"ab",
        "projections/both.nc": b"abc",
    }
    file_manifest(
        spark, write_loose_files(tmp_path / "an input", loose_files)
    ).explain()
    assert not re.search("Python|Arrow|FileScan", capsys.readouterr().out)

    packed_files = {"projections/both.nc": b"abc", "projections/packed.nc": b"abcd"}
    data_dir = write_tables(
        tmp_path / "an input",
        inbox_files=[(path, datetime.min, packed_files[path]) for path in packed_files],
    )
    expected = [
        (path, len(content)) for path, content in (loose_files | packed_files).items()
    ]
    assert_rows_equal(file_manifest(spark, data_dir).select("path", "bytes"), expected)


@pytest.mark.parametrize("data_dir", ["odd"], indirect=True)
@pytest.mark.parametrize("job", [load_file_quarantine, observation_csv_scan, zone_scan])
def test_byte_range_reads_of_loose_files_preserve_rows_and_line_numbers(
    spark, data_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(csv_files, "RANGE_BYTES", 7)
    loose_dir = write_loose_files(
        tmp_path / "loose",
        {path: text.encode() for path, text in EDGE_CASE_FILES.items()},
    )
    assert_rows_equal(job(spark, loose_dir), job(spark, data_dir))
