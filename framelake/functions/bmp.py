"""Uncompressed 24-bit BMP frames: header checks as Column expressions, pixels with NumPy.

Frame payloads are bare BMP images. Everything that only needs the header - whether a payload
is decodable, its size, why it is not - is computed in the JVM from a few header bytes, so
jobs that only need geometry never send pixels to Python. Pixel work (channel means, gray,
tensors) uses :func:`decode` inside Arrow-batched UDFs.

Header layout (little-endian): ``BM`` at 0-1, file size at 2-5, pixel offset at 10-13, width at
18-21, height at 22-25, bits per pixel at 28-29, compression at 30-33. Rows are stored
bottom-up, ``B, G, R`` per pixel, each row padded to a multiple of 4 bytes.
"""

from __future__ import annotations

import struct

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_BYTES = 54


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def le_uint(data, offset: int, width: int) -> Column:
    """Unsigned little-endian integer of ``width`` bytes at byte ``offset`` (0-based)."""
    h = F.hex(F.substring(_c(data), offset + 1, width))
    parts = [F.substring(h, 2 * i + 1, 2) for i in reversed(range(width))]
    return F.conv(F.concat(*parts), 16, 10).cast("bigint")


def header(data) -> dict[str, Column]:
    """Header fields of a payload (meaningful only when ``length >= 34``)."""
    d = _c(data)
    return {
        "length": F.octet_length(d).cast("bigint"),
        "magic": F.substring(d, 1, 2) == F.unhex(F.lit("424D")),
        "declared": le_uint(d, 2, 4),
        "pixel_offset": le_uint(d, 10, 4),
        "width": le_uint(d, 18, 4),
        "height": le_uint(d, 22, 4),
        "bits": le_uint(d, 28, 2),
        "compression": le_uint(d, 30, 4),
    }


def stride(width: Column) -> Column:
    return F.floor((width * 3 + 3) / 4) * 4


def decodable(data) -> Column:
    """True when the payload is a complete uncompressed 24-bit BMP with positive sides."""
    h = header(data)
    sides_ok = (h["width"] >= 1) & (h["height"] >= 1)
    # Divided rather than multiplied: the sides of a damaged header can be huge.
    fits = h["height"] <= F.floor((h["length"] - h["pixel_offset"]) / F.greatest(stride(h["width"]), F.lit(1)))
    ok = (
        _c(data).isNotNull()
        & (h["length"] >= 34)
        & h["magic"]
        & (h["bits"] == 24)
        & (h["compression"] == 0)
        & sides_ok
        & F.when(sides_ok, fits).otherwise(F.lit(False))
    )
    return F.coalesce(ok, F.lit(False))


def status(data) -> Column:
    """'null', 'empty', 'ok', 'truncated' (a BMP whose declared size exceeds the payload) or 'junk'."""
    d = _c(data)
    h = header(d)
    return (
        F.when(d.isNull(), F.lit("null"))
        .when(h["length"] == 0, F.lit("empty"))
        .when(decodable(d), F.lit("ok"))
        .when(h["magic"] & (h["length"] >= 6) & (h["declared"] > h["length"]), F.lit("truncated"))
        .otherwise(F.lit("junk"))
    )


def geometry(data) -> dict[str, Column]:
    """Width and height of decodable payloads, null otherwise."""
    ok = decodable(data)
    h = header(data)
    return {
        "ok": ok,
        "width": F.when(ok, h["width"]).cast("int"),
        "height": F.when(ok, h["height"]).cast("int"),
    }


def check(buf: bytes | None) -> tuple[int, int, int] | None:
    """``(width, height, pixel_offset)`` of a decodable payload, else None (same rule as :func:`decodable`)."""
    if buf is None or len(buf) < 34 or buf[:2] != b"BM":
        return None
    offset, = struct.unpack_from("<I", buf, 10)
    width, height = struct.unpack_from("<II", buf, 18)
    bits, = struct.unpack_from("<H", buf, 28)
    compression, = struct.unpack_from("<I", buf, 30)
    if bits != 24 or compression != 0 or not width or not height:
        return None
    row = (3 * width + 3) // 4 * 4
    if len(buf) < offset + height * row:
        return None
    return width, height, offset


def decode(buf: bytes) -> np.ndarray | None:
    """Top-down ``height x width x 3`` BGR array of a decodable payload, else None."""
    info = check(buf)
    if info is None:
        return None
    width, height, offset = info
    row = (3 * width + 3) // 4 * 4
    rows = np.frombuffer(buf, dtype=np.uint8, count=height * row, offset=offset).reshape(height, row)
    return rows[::-1, : 3 * width].reshape(height, width, 3)


def encode(image: np.ndarray) -> bytes:
    """A 24-bit BMP of a top-down ``height x width x 3`` BGR array."""
    height, width, _ = image.shape
    row = (3 * width + 3) // 4 * 4
    pixels = np.zeros((height, row), dtype=np.uint8)
    pixels[:, : 3 * width] = image[::-1].reshape(height, 3 * width)
    size = HEADER_BYTES + pixels.nbytes
    head = struct.pack("<2sIHHI", b"BM", size, 0, 0, HEADER_BYTES)
    info = struct.pack("<IiiHHIIiiII", 40, width, height, 1, 24, 0, pixels.nbytes, 2835, 2835, 0, 0)
    return head + info + pixels.tobytes()


def split_segment(buf: bytes | None) -> tuple[list[tuple[int, int, int, int]], int]:
    """Images of a segment of concatenated BMPs: ``[(start, size, width, height)]`` and bytes used.

    Reading starts at byte 0; an image is valid when it is decodable and its declared size is at
    least 54 and fits in the remaining bytes. The first invalid image, or fewer than 54 remaining
    bytes, ends the segment.
    """
    images = []
    pos = 0
    if buf is None:
        return images, 0
    n = len(buf)
    while n - pos >= HEADER_BYTES:
        if buf[pos : pos + 2] != b"BM":
            break
        size, = struct.unpack_from("<I", buf, pos + 2)
        if size < HEADER_BYTES or size > n - pos:
            break
        info = check(buf[pos : pos + size])
        if info is None:
            break
        images.append((pos, size, info[0], info[1]))
        pos += size
    return images, pos
