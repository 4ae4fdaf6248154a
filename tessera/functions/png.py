"""PNG codec kernels for columns of image bytes.

Only what image tables need: decoding 8-bit, non-interlaced gray and RGB
PNGs (all five row filters, any number of IDAT chunks) and encoding gray or
RGB pixels.  Work is batched: chunk parsing and inflation run per image in C
(``zlib``), and row filters are undone with NumPy across all images of the
same shape at once, so a batch of thousands of images costs a few thousand
vector operations rather than millions of Python steps.

Statuses follow the image table convention: ``ok``, ``null`` (no bytes),
``corrupt`` (not a complete, valid PNG) and ``unsupported`` (a valid PNG of
another kind, such as RGBA, palette, 16-bit or interlaced).
"""

from __future__ import annotations

import struct
import zlib
from collections import defaultdict

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"

# Channels per PNG colour type: gray, RGB, palette, gray+alpha, RGBA.
_COLOUR_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
_ALLOWED_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}


class _Corrupt(Exception):
    pass


def _parse(blob: bytes):
    """Check structure and return (width, height, depth, colour, interlace, idat)."""
    if len(blob) < 8 or blob[:8] != SIGNATURE:
        raise _Corrupt("signature")
    pos, end = 8, len(blob)
    header = None
    idat = []
    seen_iend = False
    first = True
    while pos < end:
        if pos + 8 > end:
            raise _Corrupt("truncated chunk header")
        (length,) = struct.unpack_from(">I", blob, pos)
        ctype = blob[pos + 4 : pos + 8]
        data_end = pos + 8 + length
        if data_end + 4 > end:
            raise _Corrupt("truncated chunk")
        body = blob[pos + 8 : data_end]
        (crc,) = struct.unpack_from(">I", blob, data_end)
        if zlib.crc32(body, zlib.crc32(ctype)) & 0xFFFFFFFF != crc:
            raise _Corrupt("crc")
        if first:
            if ctype != b"IHDR" or length != 13:
                raise _Corrupt("first chunk is not IHDR")
            header = struct.unpack(">IIBBBBB", body)
            first = False
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            seen_iend = True
            pos = data_end + 4
            break
        pos = data_end + 4
    if header is None or not seen_iend:
        raise _Corrupt("missing IHDR or IEND")
    width, height, depth, colour, compression, filter_method, interlace = header
    if width == 0 or height == 0 or compression != 0 or filter_method != 0 or interlace > 1:
        raise _Corrupt("header fields")
    if colour not in _COLOUR_CHANNELS or depth not in _ALLOWED_DEPTHS[colour]:
        raise _Corrupt("depth and colour type")
    if not idat:
        raise _Corrupt("no IDAT")
    return width, height, depth, colour, interlace, b"".join(idat)


def _inflate(stream: bytes, length: int) -> bytes:
    """Inflate a stream that must hold ``length`` bytes; a longer one is given up after one byte more."""
    d = zlib.decompressobj()
    try:
        out = d.decompress(stream, length + 1)
    except zlib.error as exc:
        raise _Corrupt("deflate") from exc
    if not d.eof:
        raise _Corrupt("incomplete deflate stream")
    return out


def _adam7_length(width: int, height: int, bits_per_pixel: int) -> int:
    total = 0
    for x0, y0, dx, dy in ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2)):
        w = (width - x0 + dx - 1) // dx if width > x0 else 0
        h = (height - y0 + dy - 1) // dy if height > y0 else 0
        if w and h:
            total += h * (1 + (w * bits_per_pixel + 7) // 8)
    return total


def _unfilter_group(raw: np.ndarray, channels: int) -> tuple[np.ndarray, np.ndarray]:
    """Undo row filters for ``raw`` of shape (n, height, 1 + width*channels).

    Returns the pixels (n, height, width*channels) as uint8 and a mask of
    images that used an undefined filter type.  Pixels stay uint8, whose
    wrap-around is exactly PNG's modulo-256 arithmetic; only the Average
    and Paeth predictors widen, one pixel column at a time.
    """
    n, height, stride1 = raw.shape
    stride = stride1 - 1
    width = stride // channels
    ftype = raw[:, :, 0]
    bad = (ftype > 4).any(axis=1)
    out = np.ascontiguousarray(raw[:, :, 1:])
    zero = np.zeros((n, stride), dtype=np.uint8)
    for r in range(height):
        prior = out[:, r - 1, :] if r else zero
        ft = ftype[:, r]
        sel = ft == 2
        if sel.any():
            out[sel, r, :] += prior[sel]
        sel = ft == 1
        if sel.any():
            rows = out[sel, r, :].reshape(-1, width, channels)
            out[sel, r, :] = np.cumsum(rows, axis=1, dtype=np.uint8).reshape(-1, stride)
        sel = np.nonzero(ft == 3)[0]
        if sel.size:
            cur, up_row = out[sel, r, :], prior[sel].astype(np.uint16)
            left = np.zeros((sel.size, channels), dtype=np.uint16)
            for x in range(width):
                s = slice(x * channels, (x + 1) * channels)
                left = (cur[:, s] + ((left + up_row[:, s]) >> 1)) & 0xFF
                cur[:, s] = left
            out[sel, r, :] = cur
        sel = np.nonzero(ft == 4)[0]
        if sel.size:
            cur, up_row = out[sel, r, :], prior[sel].astype(np.int16)
            left = np.zeros((sel.size, channels), dtype=np.int16)
            upleft = np.zeros((sel.size, channels), dtype=np.int16)
            for x in range(width):
                s = slice(x * channels, (x + 1) * channels)
                up = up_row[:, s]
                est = left + up - upleft
                pa, pb, pc = np.abs(est - left), np.abs(est - up), np.abs(est - upleft)
                pred = np.where((pa <= pb) & (pa <= pc), left, np.where(pb <= pc, up, upleft))
                left = (cur[:, s] + pred) & 0xFF
                upleft = up
                cur[:, s] = left
            out[sel, r, :] = cur
    return out, bad


def decode_grouped(blobs):
    """Decode PNG byte strings and keep the pixels grouped by shape.

    Returns (status, groups): ``status`` is one of ok, null, corrupt,
    unsupported per input, and ``groups`` maps (height, width, channels) to
    (indices, pixels) where ``pixels`` is a uint8 array (k, height,
    width*channels) of the ok images at those input ``indices``.  Callers
    can then work on a whole shape group with one vector operation.
    """
    status = ["ok"] * len(blobs)
    members = defaultdict(list)
    for i, blob in enumerate(blobs):
        if blob is None:
            status[i] = "null"
            continue
        try:
            w, h, depth, colour, interlace, stream = _parse(bytes(blob))
            bpp_bits = depth * _COLOUR_CHANNELS[colour]
            if interlace:
                expected = _adam7_length(w, h, bpp_bits)
            else:
                expected = h * (1 + (w * bpp_bits + 7) // 8)
            raw = _inflate(stream, expected)
            if len(raw) != expected:
                raise _Corrupt("decompressed length")
        except _Corrupt:
            status[i] = "corrupt"
            continue
        if depth != 8 or colour not in (0, 2) or interlace:
            status[i] = "unsupported"
            continue
        members[(h, w, _COLOUR_CHANNELS[colour])].append((i, raw))
    groups = {}
    for (h, w, c), items in members.items():
        stacked = np.frombuffer(bytearray(b"".join(raw for _, raw in items)), dtype=np.uint8)
        pixels, bad = _unfilter_group(stacked.reshape(len(items), h, 1 + w * c), c)
        indices = np.array([i for i, _ in items], dtype=np.int64)
        for i in indices[bad]:
            status[i] = "corrupt"
        groups[(h, w, c)] = (indices[~bad], pixels[~bad])
    return status, groups


def decode_many(blobs):
    """Decode a sequence of PNG byte strings (``None`` allowed).

    Returns five lists: status, height, width, channels, data.  ``data`` holds
    height*width*channels bytes, row by row, pixel by pixel, R, G, B order.
    Non-ok rows carry ``None`` in the last four lists.
    """
    n = len(blobs)
    status, groups = decode_grouped(blobs)
    height, width, chans, data = [None] * n, [None] * n, [None] * n, [None] * n
    for (h, w, c), (indices, pixels) in groups.items():
        for k, i in enumerate(indices.tolist()):
            height[i], width[i], chans[i] = h, w, c
            data[i] = pixels[k].tobytes()
    return status, height, width, chans, data


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(body, zlib.crc32(ctype)) & 0xFFFFFFFF)


def encode(pixels: bytes, height: int, width: int, channels: int, level: int = 6) -> bytes:
    """Encode interleaved 8-bit gray (1 channel) or RGB (3 channels) pixels as PNG."""
    if channels not in (1, 3):
        raise ValueError(f"PNG encoding supports 1 or 3 channels, not {channels}")
    stride = width * channels
    rows = np.frombuffer(pixels, dtype=np.uint8)
    if rows.size != height * stride:
        raise ValueError(f"expected {height * stride} bytes, got {rows.size}")
    filtered = np.zeros((height, stride + 1), dtype=np.uint8)
    filtered[:, 1:] = rows.reshape(height, stride)
    header = struct.pack(">IIBBBBB", width, height, 8, 0 if channels == 1 else 2, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", header) + _chunk(b"IDAT", zlib.compress(filtered.tobytes(), level)) + _chunk(b"IEND", b"")
