"""Column functions over image bytes.

Each function returns a ``Column`` backed by an Arrow UDF that runs a NumPy
kernel over many rows at once.  Shapes are parameters and default to the
32x32 RGB images of the image tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tessera.functions import kernels

HEIGHT, WIDTH, CHANNELS = 32, 32, 3

DECODED_TYPE = StructType(
    [
        StructField("status", StringType()),
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("channels", IntegerType()),
        StructField("data", BinaryType()),
    ]
)

FEATURIZED_TYPE = StructType(
    [
        StructField("status", StringType()),
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("channels", IntegerType()),
        StructField("gray_png", BinaryType()),
        StructField("features", ArrayType(DoubleType())),
    ]
)

SUMMARY_TYPE = StructType(
    [
        StructField("status", StringType()),
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("channels", IntegerType()),
        StructField("digest", BinaryType()),
        StructField("sum_r", LongType()),
        StructField("sum_g", LongType()),
        StructField("sum_b", LongType()),
        StructField("luma_hist", ArrayType(LongType())),
    ]
)

GRAY_TYPE = StructType(
    [
        StructField("status", StringType()),
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("channels", IntegerType()),
        StructField("gray", BinaryType()),
    ]
)

CHECKSUM_TYPE = StructType([StructField("sum_luma", LongType()), StructField("checksum", LongType())])


#: Images whose pixels are in a Python worker's memory at once.
SLICE = 500


def image_kernel(returns):
    """Decorator that makes a function of whole Arrow arrays a column function.

    It gets at most ``SLICE`` rows at a time and its results leave as they are made, so that
    of a large Arrow batch only the input is in a Python worker's memory as a whole.
    """

    def wrap(fn: Callable[..., pa.Array]):
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for at in range(0, len(columns[0]), SLICE):
                    yield fn(*(c.slice(at, SLICE) for c in columns))

        return arrow_udf(run, returns)

    return wrap


@lru_cache(maxsize=None)
def _interleave_udf(height: int, width: int, channels: int):
    @image_kernel(BinaryType())
    def interleave(planar: pa.Array) -> pa.Array:
        return kernels.planar_to_interleaved(planar, height, width, channels)

    return interleave


@lru_cache(maxsize=None)
def _planar_udf(kind: str, plane: int):
    if kind == "gray":
        fn, rtype = kernels.planar_gray, BinaryType()
    elif kind == "gray_features":
        fn, rtype = kernels.planar_gray_features, ArrayType(DoubleType())
    elif kind == "rgb_features":
        fn, rtype = kernels.planar_rgb_features, ArrayType(DoubleType())
    elif kind == "checksums":
        fn, rtype = kernels.planar_checksums, CHECKSUM_TYPE
    else:
        raise ValueError(kind)

    @image_kernel(rtype)
    def planar_kernel(planar: pa.Array) -> pa.Array:
        return fn(planar, plane)

    return planar_kernel


@lru_cache(maxsize=None)
def _png_udf(kind: str, height: int, width: int, channels: int):
    @image_kernel(BinaryType())
    def convert(data: pa.Array) -> pa.Array:
        return kernels.planar_png(data, height, width, channels) if kind == "encode" else kernels.png_planar(data, height, width)

    return convert


@lru_cache(maxsize=None)
def _invert_udf(size: int):
    @image_kernel(BinaryType())
    def invert(planar: pa.Array) -> pa.Array:
        return kernels.invert(planar, size)

    return invert


@image_kernel(DECODED_TYPE)
def _decode_udf(blobs: pa.Array) -> pa.Array:
    return kernels.decode_struct(blobs)


@image_kernel(SUMMARY_TYPE)
def _summary_udf(blobs: pa.Array) -> pa.Array:
    return kernels.decode_summary(blobs)


@image_kernel(GRAY_TYPE)
def _decode_gray_udf(blobs: pa.Array) -> pa.Array:
    return kernels.decode_gray(blobs)


@image_kernel(BinaryType())
def _gray_udf(channels: pa.Array, data: pa.Array) -> pa.Array:
    return kernels.gray_of_images(channels, data)


@image_kernel(BinaryType())
def _encode_udf(data: pa.Array, height: pa.Array, width: pa.Array, channels: pa.Array) -> pa.Array:
    return kernels.encode_images(data, height, width, channels)


@lru_cache(maxsize=None)
def _featurize_udf(mode: str, height: int, width: int):
    @image_kernel(FEATURIZED_TYPE)
    def featurize(blobs: pa.Array) -> pa.Array:
        return kernels.featurize_png(blobs, mode, height, width)

    return featurize


@image_kernel(ArrayType(DoubleType()))
def _scale_udf(data: pa.Array) -> pa.Array:
    return kernels.scale_bytes(data)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def planar_to_interleaved(planar, height: int = HEIGHT, width: int = WIDTH, channels: int = CHANNELS) -> Column:
    """Pixel-major image struct<height, width, channels, data> from channel-major bytes.

    Rows whose byte count is not height*width*channels give a null struct.
    """
    data = _interleave_udf(height, width, channels)(_col(planar))
    return F.when(
        data.isNotNull(),
        F.struct(
            F.lit(height).alias("height"),
            F.lit(width).alias("width"),
            F.lit(channels).alias("channels"),
            data.alias("data"),
        ),
    )


def planar_gray(planar, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """8-bit luma bytes of a planar RGB image."""
    return _planar_udf("gray", height * width)(_col(planar))


def planar_gray_features(planar, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """array<double> of L[p] / 255.0 for a planar RGB image (one Python crossing)."""
    return _planar_udf("gray_features", height * width)(_col(planar))


def planar_rgb_features(planar, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """array<double> of interleaved R, G, B values / 255.0 for a planar RGB image."""
    return _planar_udf("rgb_features", height * width)(_col(planar))


def planar_checksums(planar, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """struct<sum_luma, checksum> with checksum = sum of L[p] * (p + 1)."""
    return _planar_udf("checksums", height * width)(_col(planar))


def decode_png(image_data) -> Column:
    """struct<status, height, width, channels, data> decoded from PNG bytes."""
    return _decode_udf(_col(image_data))


def decode_summary(image_data) -> Column:
    """struct<status, height, width, channels, digest, sum_r, sum_g, sum_b, luma_hist>."""
    return _summary_udf(_col(image_data))


def decode_gray(image_data) -> Column:
    """struct<status, height, width, channels, gray>: PNG bytes straight to luma bytes."""
    # Spark repeats a deterministic UDF for every filter on its result.
    return _decode_gray_udf.asNondeterministic()(_col(image_data))


def to_grayscale(channels, data) -> Column:
    """Luma bytes of a decoded image; 1-channel images pass through."""
    return _gray_udf(_col(channels), _col(data))


def encode_png(data, height, width, channels) -> Column:
    """PNG bytes of interleaved 8-bit gray or RGB pixels."""
    return _encode_udf(_col(data), _col(height), _col(width), _col(channels))


def planar_png(planar, height: int = HEIGHT, width: int = WIDTH, channels: int = CHANNELS) -> Column:
    """PNG bytes of a planar image, in one Python crossing."""
    return _png_udf("encode", height, width, channels)(_col(planar))


def png_planar(image_data, height: int = HEIGHT, width: int = WIDTH) -> Column:
    """Planar bytes of a PNG that holds an RGB image of this size; null for others."""
    # Spark repeats a deterministic UDF for every filter on its result.
    return _png_udf("decode", height, width, CHANNELS).asNondeterministic()(_col(image_data))


def featurize_png(image_data, mode: str = "gray", height: int = HEIGHT, width: int = WIDTH) -> Column:
    """Decode, check size and featurize PNG bytes in one Python crossing.

    Returns struct<status, height, width, channels, gray_png, features>.
    """
    if mode not in ("gray", "rgb"):
        raise ValueError("mode must be 'gray' or 'rgb'")
    return _featurize_udf(mode, height, width)(_col(image_data))


def scale_pixels(data) -> Column:
    """array<double> of each byte / 255.0 (divided in double precision)."""
    return _scale_udf(_col(data))


@lru_cache(maxsize=None)
def _features_only_udf(mode: str, height: int, width: int):
    @image_kernel(ArrayType(DoubleType()))
    def features(blobs: pa.Array) -> pa.Array:
        return kernels.featurize_png(blobs, mode, height, width, with_png=False).field("features")

    return features


def png_features(image_data, mode: str = "gray", height: int = HEIGHT, width: int = WIDTH) -> Column:
    """array<double> model features of PNG bytes; null when the image does not qualify."""
    return _features_only_udf(mode, height, width).asNondeterministic()(_col(image_data))


def image_udf(fn, returns: str = "binary", shape: tuple[int, int, int] = (CHANNELS, HEIGHT, WIDTH), batched: bool = False):
    """Turn a NumPy function over images into a column function.

    ``fn`` receives a uint8 array of ``shape`` (planar: channels, height,
    width) per image, or with ``batched`` the stacked (n, *shape) array of
    up to ``SLICE`` images, which lets vectorizable functions run once for
    all of them.  ``returns`` is ``binary`` (the result's bytes as uint8) or
    ``vector`` (the result flattened to doubles, as an ML vector).  Rows that
    are null or not of the declared size give null.
    """
    from pyspark.ml.functions import array_to_vector

    size = int(np.prod(shape))
    rtype = BinaryType() if returns == "binary" else ArrayType(DoubleType())

    @image_kernel(rtype)
    def apply(planar: pa.Array) -> pa.Array:
        m, valid = kernels.fixed_matrix(planar, size)
        images = m.reshape(-1, *shape)
        if len(images) == 0:
            out = np.zeros((0, 0))
        elif batched:
            out = np.asarray(fn(images)).reshape(len(images), -1)
        else:
            out = np.stack([np.asarray(fn(img)).reshape(-1) for img in images])
        if returns == "binary":
            return kernels.binary_from_matrix(out.astype(np.uint8), valid)
        return kernels.doubles_from_matrix(out.astype(np.float64), valid, divisor=1.0)

    def column(planar) -> Column:
        result = apply(_col(planar))
        return F.when(result.isNotNull(), array_to_vector(result)) if returns == "vector" else result

    return column
