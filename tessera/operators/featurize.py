"""Feature tables and the featurizing pipeline stage.

The gray feature table holds, per upload that decodes to a 32x32 8-bit gray
or RGB image, a gray PNG and 1,024 features L[p] / 255.0; the RGB table holds
3,072 interleaved colour features per 32x32 RGB image.  Decoding, luma,
scaling and gray PNG encoding happen in one Arrow UDF call per batch, so the
pixels cross into Python once.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import images as fx
from tessera.operators.io import write_partitioned

GRAY_COLUMNS = ["image_id", "label", "grayscale_data", "features"]
RGB_COLUMNS = ["image_id", "label", "features"]


def unique_uploads(png_images: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per image_id (rows sharing an image_id are copies)."""
    df = png_images.select(*columns) if columns else png_images
    return df.dropDuplicates(["image_id"])


def featurize_uploads(uploads: DataFrame, mode: str = "gray", height: int = 32, width: int = 32) -> DataFrame:
    """Add status, grayscale_data (gray mode) and features for each upload row.

    status is 'ok' for rows the feature table keeps; otherwise the reason it
    cannot: null, corrupt, unsupported, wrong_size or (RGB mode) not_rgb.
    """
    f = fx.featurize_png("image_data", mode, height, width)
    staged = uploads.select("image_id", "label", f.alias("f"))
    cols = ["image_id", "label", F.col("f.status").alias("status")]
    if mode == "gray":
        cols.append(F.col("f.gray_png").alias("grayscale_data"))
    cols.append(F.col("f.features").alias("features"))
    return staged.select(*cols)


def feature_table_to(uploads: DataFrame, path: str, mode: str = "gray") -> tuple[DataFrame, DataFrame]:
    """Featurize once and write the feature table and its quarantine under ``path``.

    Returns (feature table, quarantine of image_id, label, reason).
    """
    featurized = featurize_uploads(uploads, mode)
    parts = write_partitioned(featurized, path, "outcome", {"features": "status = 'ok'"}, default="quarantine")
    table = parts["features"].select(*(GRAY_COLUMNS if mode == "gray" else RGB_COLUMNS))
    quarantine = parts["quarantine"].select("image_id", "label", F.col("status").alias("reason"))
    return table, quarantine


def labelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows whose label is one of the ten classes."""
    return df.where(F.col(label).between(0, 9))


def with_vectors(df: DataFrame, array_col: str = "features", vector_col: str = "features") -> DataFrame:
    """Replace an array<double> feature column by an ML vector column (null stays null)."""
    arr = F.col(array_col)
    return df.withColumn(vector_col, F.when(arr.isNotNull(), array_to_vector(arr)))


class PngFeaturizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage turning PNG bytes into a model feature vector.

    mode 'gray' gives 1,024 luma features, 'rgb' 3,072 interleaved colour
    features.  Images that do not qualify (null, corrupt, unsupported, other
    sizes) get a null vector; drop them before fitting.
    """

    mode = Param(Params._dummy(), "mode", "gray or rgb", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCol: str = "image_data", outputCol: str = "features", mode: str = "gray"):
        super().__init__()
        self._setDefault(inputCol="image_data", outputCol="features", mode="gray")
        self._set(**self._input_kwargs)

    def getMode(self) -> str:
        return self.getOrDefault(self.mode)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feats = fx.png_features(self.getInputCol(), self.getMode())
        return dataset.withColumn(self.getOutputCol(), F.when(feats.isNotNull(), array_to_vector(feats)))


class PlanarFeaturizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage turning raw planar RGB bytes into the 1,024 luma features of a model; null for other sizes."""

    @keyword_only
    def __init__(self, inputCol: str = "planar", outputCol: str = "features"):
        super().__init__()
        self._setDefault(inputCol="planar", outputCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pixels = fx.planar_gray_features(self.getInputCol())
        return dataset.withColumn(self.getOutputCol(), F.when(pixels.isNotNull(), array_to_vector(pixels)))
