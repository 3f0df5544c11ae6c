"""Well-known binary (WKB) Polygon and MultiPolygon decoding.

A per-feature helper for reading polygon layers; zone layers are small, so
this never runs per order.
"""

from __future__ import annotations

import json
import struct

# WKB geometry type codes handled here (2D only).
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6
_EWKB_SRID_FLAG = 0x20000000


class WkbError(ValueError):
    """The bytes are not a 2D WKB Polygon or MultiPolygon."""


def _read_header(buf: bytes, off: int) -> tuple[str, int, int]:
    if off >= len(buf):
        raise WkbError("truncated WKB header")
    order = buf[off]
    if order not in (0, 1):
        raise WkbError(f"bad byte-order flag {order}")
    endian = "<" if order == 1 else ">"
    (gtype,) = struct.unpack_from(endian + "I", buf, off + 1)
    off += 5
    if gtype & _EWKB_SRID_FLAG:
        gtype &= ~_EWKB_SRID_FLAG
        off += 4
    return endian, gtype, off


def _read_polygon_body(buf: bytes, off: int, endian: str) -> tuple[list, int]:
    (nrings,) = struct.unpack_from(endian + "I", buf, off)
    off += 4
    rings = []
    for _ in range(nrings):
        (npts,) = struct.unpack_from(endian + "I", buf, off)
        off += 4
        flat = struct.unpack_from(endian + f"{2 * npts}d", buf, off)
        off += 16 * npts
        rings.append([[flat[2 * i], flat[2 * i + 1]] for i in range(npts)])
    return rings, off


def decode_wkb_polygons(buf: bytes) -> list:
    """Decode WKB into a list of polygons (each a list of rings of [x, y]).

    Each geometry, including each polygon nested in a MultiPolygon, carries
    its own byte order.  Anything but a 2D Polygon or MultiPolygon raises.
    """
    try:
        endian, gtype, off = _read_header(buf, 0)
        if gtype == WKB_POLYGON:
            rings, off = _read_polygon_body(buf, off, endian)
            parts = [rings]
        elif gtype == WKB_MULTIPOLYGON:
            (nparts,) = struct.unpack_from(endian + "I", buf, off)
            off += 4
            parts = []
            for _ in range(nparts):
                part_endian, part_type, off = _read_header(buf, off)
                if part_type != WKB_POLYGON:
                    raise WkbError(f"MultiPolygon member of type {part_type}")
                rings, off = _read_polygon_body(buf, off, part_endian)
                parts.append(rings)
        else:
            raise WkbError(f"geometry type {gtype} is not a Polygon or MultiPolygon")
    except struct.error as exc:
        raise WkbError(f"truncated WKB: {exc}") from exc
    if off != len(buf):
        raise WkbError("trailing bytes after geometry")
    return parts



def polygons_json(buf: bytes) -> str:
    """WKB -> MultiPolygon coordinate text; float repr round-trips exactly."""
    return json.dumps(decode_wkb_polygons(buf))
