"""Reader for classic NetCDF files (versions 1 and 2), for use inside Spark tasks.

The format is a short header followed by big-endian arrays, so any array slice can be read by byte offset.
"""

import math
import re
from datetime import date
from itertools import zip_longest
from typing import NamedTuple

import numpy as np

from gridfold.runtime import register_pickle_by_value
from gridfold.sources.loose_files import LazyFileBytes

register_pickle_by_value(__name__)

# Data offset width in bytes by file signature, and NumPy dtype by NetCDF type code.
_OFFSET_BYTES = {b"CDF\x01": 4, b"CDF\x02": 8}
_NETCDF_DTYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}

_SPATIAL_AXES = (("lat", "lon"), ("latitude", "longitude"))
_GREGORIAN_CALENDARS = ("standard", "gregorian", "proleptic_gregorian")
_TIME_UNITS_PATTERN = re.compile(
    r"\s*days since\s+(\d+)-(\d+)-(\d+)(?:[ T]+(\d+):(\d+)(?::(\d+))?)?"
)


class UnreadableRasterError(Exception):
    """A raster cannot be decoded. The message is a reason code: other_format, cut_short, other_calendar or other_layout."""


class Variable(NamedTuple):
    """A NetCDF variable's metadata and the byte layout of its data in the file."""

    dimensions: tuple[str, ...]
    attributes: dict
    content: bytes | LazyFileBytes
    dtype: np.dtype
    start: int
    shape: list[int]
    strides: list[int]

    def transposed(self) -> "Variable":
        """Return a view of the variable with the last two axes swapped."""
        layout = {
            name: getattr(self, name) for name in ("dimensions", "shape", "strides")
        }
        return self._replace(
            **{
                name: (*values[:-2], values[-1], values[-2])
                for name, values in layout.items()
            }
        )

    def stored(self, *index: int | slice) -> np.ndarray:
        """Read a slice of raw values, one record at a time because records are interleaved with other variables."""
        indexers = [
            range(length)[idx]
            for length, idx in zip_longest(self.shape, index, fillvalue=slice(None))
        ]
        records, *inner_ranges = (
            range(idx, idx + 1) if isinstance(idx, int) else idx for idx in indexers
        )
        shape = list(map(len, inner_ranges))
        strides = self.strides[1:]
        base_offset = self.start + sum(
            idx.start * stride for idx, stride in zip(inner_ranges, strides)
        )
        result = np.empty((len(records), *shape), self.dtype)
        size = _byte_extent(shape, strides, self.dtype)
        for i, record in enumerate(records if size else ()):
            start = base_offset + record * self.strides[0]
            result[i] = np.ndarray(
                shape,
                self.dtype,
                self.content[start : start + size],
                strides=strides or None,
            )
        return result.reshape([len(idx) for idx in indexers if isinstance(idx, range)])

    def unpack(self, *index: int | slice) -> np.ndarray:
        """Read a slice in physical units, applying scale and offset and replacing fill values with NaN."""
        raw = self.stored(*index)
        scale = self.attributes.get("scale_factor", 1)
        offset = self.attributes.get("add_offset", 0)
        values = raw.astype(np.float64) * float(scale) + float(offset)
        if "_FillValue" in self.attributes:
            values[raw == self.attributes["_FillValue"]] = np.nan
        return values


class Raster(NamedTuple):
    """A stack of raster layers, with ``data`` indexed by ``dates``, ``latitudes`` and ``longitudes``."""

    dates: list[date]
    latitudes: np.ndarray
    longitudes: np.ndarray
    data: Variable


def open_raster(content: bytes | LazyFileBytes) -> Raster:
    """Open a file's (time, lat, lon) or (time, lon, lat) variable with its axes, or raise ``UnreadableRasterError``."""
    variables = {
        name: var
        for name, var in _read_variables(content).items()
        if var.dtype.kind != "S"
    }
    try:
        data = next(
            variable for variable in variables.values() if len(variable.dimensions) == 3
        )
        data = next(
            view
            for view in (data, data.transposed())
            if view.dimensions[1:] in _SPATIAL_AXES
        )
        axes = {
            name: variable
            for name, variable in variables.items()
            if variable.dimensions == (name,)
        }
        time, latitude, longitude = (axes[name] for name in data.dimensions)
        if time.attributes.get("calendar", "standard") not in _GREGORIAN_CALENDARS:
            raise UnreadableRasterError("other_calendar")
        *epoch, hours, minutes, seconds = map(
            int, _TIME_UNITS_PATTERN.match(time.attributes["units"]).groups("0")
        )
        days = np.floor(time.unpack() + (hours * 3600 + minutes * 60 + seconds) / 86400)
        dates = [date.fromordinal(date(*epoch).toordinal() + int(day)) for day in days]
        data.unpack(
            slice(0)
        )  # Fail fast on a non-numeric scale or offset, before any layer is emitted.
        return Raster(dates, latitude.unpack(), longitude.unpack(), data)
    except (
        StopIteration,
        LookupError,
        AttributeError,
        TypeError,
        ValueError,
        OverflowError,
    ) as error:
        raise UnreadableRasterError("other_layout") from error


class _HeaderReader:
    """Sequential reader for the header, whose fields are all padded to a multiple of four bytes."""

    def __init__(self, content: bytes | LazyFileBytes):
        self._content, self._position = content, 4

    def take(self, size: int) -> bytes:
        start, self._position = self._position, self._position + _padded_size(size)
        if self._position > len(self._content):
            raise UnreadableRasterError("cut_short")
        return self._content[start : start + size]

    def number(self, size: int = 4) -> int:
        return int.from_bytes(self.take(size), "big")

    def name(self) -> str:
        return self.take(self.number()).decode(errors="replace")

    def dtype(self) -> np.dtype:
        type_code = self.number()
        if type_code not in _NETCDF_DTYPES:
            raise UnreadableRasterError("other_layout")
        return np.dtype(_NETCDF_DTYPES[type_code])

    def entries(self) -> range:
        _tag, count = self.number(), self.number()
        return range(count)

    def attributes(self) -> dict:
        """Read an attribute list, decoding text as strings and keeping only the first value of numeric attributes."""
        attributes = {}
        for _ in self.entries():
            name, dtype = self.name(), self.dtype()
            raw = self.take(self.number() * dtype.itemsize)
            if dtype.kind == "S":
                attributes[name] = raw.rstrip(b"\0").decode(errors="replace")
            elif raw:
                attributes[name] = np.frombuffer(raw, dtype)[0]
        return attributes


def _read_variables(content: bytes | LazyFileBytes) -> dict[str, Variable]:
    if content[:4] not in _OFFSET_BYTES:
        raise UnreadableRasterError("other_format")
    header = _HeaderReader(content)
    num_records = header.number()
    dimensions = [(header.name(), header.number()) for _ in header.entries()]
    header.attributes()

    var_specs, record_var_sizes = [], []
    for _ in header.entries():
        name, dim_ids = header.name(), [header.number() for _ in range(header.number())]
        if any(dim_id >= len(dimensions) for dim_id in dim_ids):
            raise UnreadableRasterError("other_layout")
        axes, lengths = tuple(dimensions[n][0] for n in dim_ids), [
            dimensions[n][1] for n in dim_ids
        ]
        attributes, dtype, _size = header.attributes(), header.dtype(), header.number()
        strides = [
            dtype.itemsize * math.prod(lengths[n + 1 :]) for n in range(len(lengths))
        ]
        var_specs.append(
            (
                name,
                axes,
                lengths,
                strides,
                attributes,
                dtype,
                header.number(_OFFSET_BYTES[content[:4]]),
            )
        )
        if lengths[:1] == [0]:
            record_var_sizes.append(strides[0])

    # Variables along the record (unlimited) dimension, whose length is stored as 0, are interleaved record by record.
    record_size = (
        record_var_sizes[0]
        if len(record_var_sizes) == 1
        else sum(map(_padded_size, record_var_sizes))
    )
    variables = {}
    for name, axes, shape, strides, attributes, dtype, start in var_specs:
        if shape[:1] == [0]:
            shape[0], strides[0] = num_records, record_size
        if all(shape) and start + _byte_extent(shape, strides, dtype) > len(content):
            raise UnreadableRasterError("cut_short")
        variables[name] = Variable(
            axes, attributes, content, dtype, start, shape, strides
        )
    return variables


def _byte_extent(shape: list[int], strides: list[int], dtype: np.dtype) -> int:
    """Return the number of bytes from the start of an array's first element to the end of its last."""
    return (
        sum((length - 1) * stride for length, stride in zip(shape, strides))
        + dtype.itemsize
        if all(shape)
        else 0
    )


def _padded_size(size: int) -> int:
    return size + -size % 4
