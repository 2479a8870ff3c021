"""Build small classic-format NetCDF files for use as test inputs."""

import struct

import numpy as np

_TYPE_CODES = {"i1": 1, "S1": 2, "i2": 3, "i4": 4, "f4": 5, "f8": 6}


def build_netcdf(
    values,
    days,
    latitudes,
    longitudes,
    dtype: str = "f8",
    version: int = 1,
    as_records: bool = False,
    units: str = "days since 1900-01-01",
    calendar: str | None = None,
    **data_attributes,
) -> bytes:
    """Return the bytes of a NetCDF file containing one data variable with dimensions (time, lat, lon)."""
    data = np.asarray(values, f">{dtype}").reshape(
        len(days), len(latitudes), len(longitudes)
    )
    time_attributes = {"units": units} | ({"calendar": calendar} if calendar else {})
    variables = [
        ("lon", [2], {}, np.asarray(longitudes, ">f8")),
        ("lat", [1], {}, np.asarray(latitudes, ">f8")),
        ("amount", [0, 1, 2], data_attributes, data),
        ("time", [0], time_attributes, np.asarray(days, ">f8")),
    ]
    num_fixed_vars = 2 if as_records else 4
    chunks = [_pad(array.tobytes()) for *_, array in variables[:num_fixed_vars]]
    chunks += [
        _pad(array[i : i + 1].tobytes())
        for i in range(len(days))
        for *_, array in variables[num_fixed_vars:]
    ]
    dim_lengths = {
        "time": 0 if as_records else len(days),
        "lat": len(latitudes),
        "lon": len(longitudes),
    }

    def build_header(data_offset: int) -> bytes:
        parts = [
            b"CDF",
            bytes([version]),
            _pack_ints(len(days) if as_records else 0),
            _pack_ints(10, 3),
        ]
        parts += [
            _pack_name(name) + _pack_ints(length)
            for name, length in dim_lengths.items()
        ]
        parts += [
            _pack_attributes({"title": "made up for a test"}),
            _pack_ints(11, len(variables)),
        ]
        for (name, dim_ids, attributes, array), chunk in zip(
            variables, [*chunks, b"", b""]
        ):
            parts += [
                _pack_name(name),
                _pack_ints(len(dim_ids), *dim_ids),
                _pack_attributes(attributes),
            ]
            parts += [
                _pack_ints(_TYPE_CODES[array.dtype.str[1:]], len(chunk)),
                data_offset.to_bytes(4 * version, "big"),
            ]
            data_offset += len(chunk)
        return b"".join(parts)

    return build_header(len(build_header(0))) + b"".join(chunks)


def _pack_ints(*numbers: int) -> bytes:
    return struct.pack(f">{len(numbers)}i", *numbers)


def _pad(data: bytes) -> bytes:
    return data + b"\0" * (-len(data) % 4)


def _pack_name(name: str) -> bytes:
    return _pack_ints(len(name)) + _pad(name.encode())


def _pack_attributes(attributes: dict) -> bytes:
    parts = [_pack_ints(12 if attributes else 0, len(attributes))]
    for name, value in attributes.items():
        array = (
            np.frombuffer(value.encode(), "S1")
            if isinstance(value, str)
            else np.atleast_1d(value)
        )
        big_endian = array.astype(array.dtype.newbyteorder(">"))
        parts += [
            _pack_name(name),
            _pack_ints(_TYPE_CODES[array.dtype.str[1:]], len(array)),
            _pad(big_endian.tobytes()),
        ]
    return b"".join(parts)
