"""Register the image functions for use in Spark SQL.

After ``register_image_functions(spark)``, analysts can featurize uploads in
a query, for example::

    SELECT image_id, png_gray_features(image_data) AS features FROM uploads
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tessera.functions import images as fx

# SQL name -> (Arrow UDF, one-line description).
FUNCTIONS = {
    "png_decode": (fx._decode_udf, "PNG bytes -> struct<status, height, width, channels, data>"),
    "png_decode_gray": (fx._decode_gray_udf, "PNG bytes -> struct<status, height, width, channels, gray>"),
    "png_gray_features": (fx._features_only_udf("gray", 32, 32), "PNG bytes -> 1,024 luma features / 255, null if not 32x32 gray or RGB"),
    "png_rgb_features": (fx._features_only_udf("rgb", 32, 32), "PNG bytes -> 3,072 interleaved RGB features / 255, null if not 32x32 RGB"),
    "planar_gray": (fx._planar_udf("gray", 1024), "planar RGB bytes -> 1,024 luma bytes"),
    "planar_gray_features": (fx._planar_udf("gray_features", 1024), "planar RGB bytes -> 1,024 luma features / 255"),
    "planar_rgb_features": (fx._planar_udf("rgb_features", 1024), "planar RGB bytes -> 3,072 interleaved features / 255"),
    "planar_interleave": (fx._interleave_udf(32, 32, 3), "planar RGB bytes -> pixel-major RGB bytes"),
    "planar_checksums": (fx._planar_udf("checksums", 1024), "planar RGB bytes -> struct<sum_luma, checksum>"),
    "image_invert": (fx._invert_udf(3072), "planar bytes -> 255 - each byte"),
    "png_encode": (fx._encode_udf, "(data, height, width, channels) -> PNG bytes"),
}


def register_image_functions(spark: SparkSession) -> list[str]:
    """Register every image function under its SQL name; returns the names."""
    for name, (udf, _) in FUNCTIONS.items():
        spark.udf.register(name, udf)
    return list(FUNCTIONS)
