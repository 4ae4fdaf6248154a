"""NumPy kernels over Arrow arrays of image bytes.

Each kernel takes whole Arrow batches, views the fixed-size images of a batch
as one (n, size) uint8 matrix without copying, and computes the result for all
images with a handful of vector operations.  Rows that are null or of the
wrong length give null.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.functions import png

# Fixed-point BT.601 luma weights in 1/65536 units, with the rounding term:
# L = (19595*R + 38470*G + 7471*B + 32768) >> 16
LUMA_WEIGHTS = (19595, 38470, 7471)
LUMA_ROUNDING = 32768
LUMA_SHIFT = 16


def _offsets(arr: pa.Array) -> np.ndarray:
    width = np.int64 if pa.types.is_large_binary(arr.type) else np.int32
    raw = np.frombuffer(arr.buffers()[1], dtype=width)
    return raw[arr.offset : arr.offset + len(arr) + 1].astype(np.int64)


def fixed_matrix(arr: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """View a binary array as (rows of exactly ``size`` bytes, valid mask).

    Returns the matrix of valid rows only (k, size) and the boolean mask of
    length n marking which rows they are.
    """
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    n = len(arr)
    if n == 0:
        return np.zeros((0, size), dtype=np.uint8), np.zeros(0, dtype=bool)
    offs = _offsets(arr)
    lengths = np.diff(offs)
    valid = lengths == size
    if arr.null_count:
        valid &= np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    data = np.frombuffer(arr.buffers()[2], dtype=np.uint8) if arr.buffers()[2] is not None else np.zeros(0, np.uint8)
    if valid.all() and offs[-1] - offs[0] == n * size:
        return data[offs[0] : offs[-1]].reshape(n, size), valid
    starts = offs[:-1][valid]
    idx = starts[:, None] + np.arange(size)[None, :]
    return data[idx] if idx.size else np.zeros((0, size), dtype=np.uint8), valid


def binary_from_matrix(matrix: np.ndarray, valid: np.ndarray) -> pa.Array:
    """Inverse of ``fixed_matrix``: rows of ``matrix`` at valid positions, null elsewhere."""
    n = len(valid)
    width = matrix.shape[1] if matrix.ndim == 2 else 0
    lengths = np.where(valid, width, 0)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    body = np.ascontiguousarray(matrix, dtype=np.uint8).tobytes()
    out = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(body)])
    if not valid.all():
        out = pc.if_else(pa.array(valid), out, pa.scalar(None, pa.binary()))
    return out


def doubles_from_matrix(matrix: np.ndarray, valid: np.ndarray, divisor: float = 255.0) -> pa.Array:
    """A list<double> array holding ``matrix / divisor`` rows at valid positions."""
    n = len(valid)
    width = matrix.shape[1] if matrix.ndim == 2 else 0
    lengths = np.where(valid, width, 0)
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    values = pa.array(matrix.reshape(-1).astype(np.float64) / divisor, type=pa.float64())
    mask = None if valid.all() else pa.array(~valid)
    return pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), values, mask=mask)


def luma_of_planes(r: np.ndarray, g: np.ndarray, b: np.ndarray) -> np.ndarray:
    wr, wg, wb = LUMA_WEIGHTS
    acc = wr * r.astype(np.int64) + wg * g.astype(np.int64) + wb * b.astype(np.int64) + LUMA_ROUNDING
    return (acc >> LUMA_SHIFT).astype(np.uint8)


def planar_to_interleaved(planar: pa.Array, height: int, width: int, channels: int) -> pa.Array:
    """Channel-major bytes to pixel-major bytes: out[(y*W + x)*C + c] = in[c*H*W + y*W + x]."""
    plane = height * width
    m, valid = fixed_matrix(planar, plane * channels)
    out = m.reshape(-1, channels, plane).transpose(0, 2, 1).reshape(-1, plane * channels)
    return binary_from_matrix(out, valid)


def planar_luma_matrix(planar: pa.Array, plane: int) -> tuple[np.ndarray, np.ndarray]:
    m, valid = fixed_matrix(planar, plane * 3)
    return luma_of_planes(m[:, :plane], m[:, plane : 2 * plane], m[:, 2 * plane :]), valid


def planar_gray(planar: pa.Array, plane: int) -> pa.Array:
    lum, valid = planar_luma_matrix(planar, plane)
    return binary_from_matrix(lum, valid)


def planar_gray_features(planar: pa.Array, plane: int) -> pa.Array:
    lum, valid = planar_luma_matrix(planar, plane)
    return doubles_from_matrix(lum, valid)


def planar_rgb_features(planar: pa.Array, plane: int) -> pa.Array:
    m, valid = fixed_matrix(planar, plane * 3)
    inter = m.reshape(-1, 3, plane).transpose(0, 2, 1).reshape(-1, plane * 3)
    return doubles_from_matrix(inter, valid)


def invert(planar: pa.Array, size: int) -> pa.Array:
    m, valid = fixed_matrix(planar, size)
    return binary_from_matrix(255 - m, valid)


def planar_checksums(planar: pa.Array, plane: int) -> pa.Array:
    """struct<sum_luma, checksum>: sum of L[p] and of L[p] * (p + 1)."""
    lum, valid = planar_luma_matrix(planar, plane)
    weights = np.arange(1, plane + 1, dtype=np.int64)
    lum64 = lum.astype(np.int64)
    sums = np.zeros(len(valid), dtype=np.int64)
    checks = np.zeros(len(valid), dtype=np.int64)
    sums[valid] = lum64.sum(axis=1)
    checks[valid] = lum64 @ weights
    mask = pa.array(~valid)
    return pa.StructArray.from_arrays(
        [pa.array(sums, mask=~valid), pa.array(checks, mask=~valid)], names=["sum_luma", "checksum"], mask=mask if not valid.all() else None
    )


def _gray_of_decoded(data: bytes, channels: int) -> np.ndarray:
    px = np.frombuffer(data, dtype=np.uint8)
    if channels == 1:
        return px
    rgb = px.reshape(-1, 3)
    return luma_of_planes(rgb[:, 0], rgb[:, 1], rgb[:, 2])


def decode_struct(blobs: pa.Array) -> pa.Array:
    """struct<status, height, width, channels, data> for a column of PNG bytes."""
    status, h, w, c, data = png.decode_many(blobs.to_pylist())
    return pa.StructArray.from_arrays(
        [
            pa.array(status, pa.string()),
            pa.array(h, pa.int32()),
            pa.array(w, pa.int32()),
            pa.array(c, pa.int32()),
            pa.array(data, pa.binary()),
        ],
        names=["status", "height", "width", "channels", "data"],
    )


def gray_of_images(channels: pa.Array, data: pa.Array) -> pa.Array:
    """Luma bytes for decoded images (gray images pass through unchanged)."""
    out = []
    for c, d in zip(channels.to_pylist(), data.to_pylist()):
        if d is None or c not in (1, 3):
            out.append(None)
        else:
            out.append(_gray_of_decoded(d, c).tobytes())
    return pa.array(out, pa.binary())


def group_luma(pixels: np.ndarray, channels: int) -> np.ndarray:
    """Luma (k, height*width) uint8 for a shape group of decoded images (k, height, width*channels)."""
    k = pixels.shape[0]
    if channels == 1:
        return pixels.reshape(k, -1)
    rgb = pixels.reshape(k, -1, 3)
    return luma_of_planes(rgb[:, :, 0], rgb[:, :, 1], rgb[:, :, 2])


def _shape_columns(n: int, groups):
    hs, ws, cs = [None] * n, [None] * n, [None] * n
    for (h, w, c), (idx, _) in groups.items():
        for i in idx.tolist():
            hs[i], ws[i], cs[i] = h, w, c
    return hs, ws, cs


def featurize_png(blobs: pa.Array, mode: str, height: int, width: int, with_png: bool = True) -> pa.Array:
    """Decode, check the shape and featurize PNG bytes in one pass.

    ``mode`` is ``gray`` (luma, 1 value per pixel, plus a gray PNG) or ``rgb``
    (3 interleaved values per pixel; only RGB images qualify).  Returns
    struct<status, height, width, channels, gray_png, features> where status is
    the decode status, or ``wrong_size`` / ``not_rgb`` for decodable images
    the feature table cannot use.  Luma and scaling run once per shape group.
    """
    status, groups = png.decode_grouped(blobs.to_pylist())
    n = len(status)
    hs, ws, cs = _shape_columns(n, groups)
    size = height * width * (1 if mode == "gray" else 3)
    out_status = list(status)
    full = np.zeros((n, size), dtype=np.uint8)
    keep = np.zeros(n, dtype=bool)
    grays = [None] * n
    for (h, w, c), (idx, px) in groups.items():
        if (h, w) != (height, width):
            for i in idx.tolist():
                out_status[i] = "wrong_size"
            continue
        if mode == "rgb":
            if c != 3:
                for i in idx.tolist():
                    out_status[i] = "not_rgb"
                continue
            vals = px.reshape(len(idx), -1)
        else:
            vals = group_luma(px, c)
            if with_png:
                for k, i in enumerate(idx.tolist()):
                    grays[i] = png.encode(vals[k].tobytes(), height, width, 1)
        full[idx] = vals
        keep[idx] = True
    feats = doubles_from_matrix(full[keep], keep)
    return pa.StructArray.from_arrays(
        [
            pa.array(out_status, pa.string()),
            pa.array(hs, pa.int32()),
            pa.array(ws, pa.int32()),
            pa.array(cs, pa.int32()),
            pa.array(grays, pa.binary()),
            feats,
        ],
        names=["status", "height", "width", "channels", "gray_png", "features"],
    )


def scale_bytes(arr: pa.Array) -> pa.Array:
    """list<double> of every byte / 255.0, for binary values of any length."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if len(arr) == 0:
        return pa.array([], pa.list_(pa.float64()))
    offs = _offsets(arr)
    data = np.frombuffer(arr.buffers()[2], dtype=np.uint8) if arr.buffers()[2] is not None else np.zeros(0, np.uint8)
    values = pa.array(data[offs[0] : offs[-1]].astype(np.float64) / 255.0, type=pa.float64())
    mask = pa.array(~np.asarray(arr.is_valid().to_numpy(zero_copy_only=False), dtype=bool)) if arr.null_count else None
    return pa.ListArray.from_arrays(pa.array(offs - offs[0], type=pa.int32()), values, mask=mask)


def planar_png(planar: pa.Array, height: int, width: int, channels: int) -> pa.Array:
    """PNG bytes of channel-major images; null for other sizes."""
    m, valid = fixed_matrix(planar, height * width * channels)
    pixels = m.reshape(-1, channels, height * width).transpose(0, 2, 1)
    out = np.full(len(valid), None, dtype=object)
    out[valid] = [png.encode(image.tobytes(), height, width, channels) for image in pixels]
    return pa.array(out.tolist(), pa.binary())


def png_planar(blobs: pa.Array, height: int, width: int) -> pa.Array:
    """Channel-major bytes of the PNGs that decode to RGB images of this size; null for others."""
    status, groups = png.decode_grouped(blobs.to_pylist())
    valid = np.zeros(len(status), bool)
    out = np.zeros((len(status), 3 * height * width), np.uint8)
    at, pixels = groups.get((height, width, 3), (np.zeros(0, np.int64), np.zeros((0, height, width * 3), np.uint8)))
    out[at] = pixels.reshape(-1, height * width, 3).transpose(0, 2, 1).reshape(-1, 3 * height * width)
    valid[at] = True
    return binary_from_matrix(out[valid], valid)


def encode_images(data: pa.Array, height: pa.Array, width: pa.Array, channels: pa.Array) -> pa.Array:
    out = []
    for d, h, w, c in zip(data.to_pylist(), height.to_pylist(), width.to_pylist(), channels.to_pylist()):
        out.append(None if d is None or h is None or w is None or c is None else png.encode(d, h, w, c))
    return pa.array(out, pa.binary())


def decode_summary(blobs: pa.Array) -> pa.Array:
    """Per-image facts that reports aggregate, without returning the pixels.

    struct<status, height, width, channels, digest, sum_r, sum_g, sum_b,
    luma_hist>: ``digest`` is SHA-256 over (height, width, channels, pixels),
    so equal digests mean equal decoded content; channel sums are for RGB
    images only; ``luma_hist`` counts the 256 luma values of the image (gray
    images use their own values).  Sums and histograms are computed for a
    whole shape group at once.
    """
    import hashlib
    import struct as _struct

    status, groups = png.decode_grouped(blobs.to_pylist())
    n = len(status)
    hs, ws, cs = _shape_columns(n, groups)
    digests = [None] * n
    sums = np.zeros((n, 3), dtype=np.int64)
    has_sums = np.zeros(n, dtype=bool)
    hists = np.zeros((n, 256), dtype=np.int64)
    has_hist = np.zeros(n, dtype=bool)
    for (h, w, c), (idx, px) in groups.items():
        k = len(idx)
        flat = px.reshape(k, -1)
        header = _struct.pack(">III", h, w, c)
        for j, i in enumerate(idx.tolist()):
            digests[i] = hashlib.sha256(header + flat[j].tobytes()).digest()
        if c == 3:
            sums[idx] = flat.reshape(k, -1, 3).sum(axis=1, dtype=np.int64)
            has_sums[idx] = True
        lum = group_luma(px, c).astype(np.int64)
        offsets = (np.arange(k, dtype=np.int64) * 256)[:, None]
        hists[idx] = np.bincount((lum + offsets).ravel(), minlength=256 * k).reshape(k, 256)
        has_hist[idx] = True
    lengths = np.where(has_hist, 256, 0)
    list_offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(lengths, out=list_offsets[1:])
    hist_arr = pa.ListArray.from_arrays(
        pa.array(list_offsets, pa.int32()),
        pa.array(hists[has_hist].reshape(-1), pa.int64()),
        mask=None if has_hist.all() else pa.array(~has_hist),
    )
    channel = [pa.array(sums[:, k], pa.int64(), mask=~has_sums) for k in range(3)]
    return pa.StructArray.from_arrays(
        [
            pa.array(status, pa.string()),
            pa.array(hs, pa.int32()),
            pa.array(ws, pa.int32()),
            pa.array(cs, pa.int32()),
            pa.array(digests, pa.binary()),
            *channel,
            hist_arr,
        ],
        names=["status", "height", "width", "channels", "digest", "sum_r", "sum_g", "sum_b", "luma_hist"],
    )


def decode_gray(blobs: pa.Array) -> pa.Array:
    """struct<status, height, width, channels, gray>: decode and reduce to luma in one pass."""
    status, groups = png.decode_grouped(blobs.to_pylist())
    n = len(status)
    hs, ws, cs = _shape_columns(n, groups)
    grays = [None] * n
    for (h, w, c), (idx, px) in groups.items():
        lum = group_luma(px, c)
        for k, i in enumerate(idx.tolist()):
            grays[i] = lum[k].tobytes()
    return pa.StructArray.from_arrays(
        [pa.array(status, pa.string()), pa.array(hs, pa.int32()), pa.array(ws, pa.int32()), pa.array(cs, pa.int32()), pa.array(grays, pa.binary())],
        names=["status", "height", "width", "channels", "gray"],
    )
