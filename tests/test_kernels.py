"""Property tests of the pixel kernels against plain NumPy, and SQL access to them."""

import struct
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions import kernels, png


def planar_images(n_max=6, size=3072):
    return st.lists(st.one_of(st.none(), st.binary(min_size=size, max_size=size), st.binary(max_size=8)), min_size=0, max_size=n_max)


@settings(max_examples=30, deadline=None)
@given(planar_images())
def test_layout_luma_invert_match_numpy(images):
    arr = pa.array(images, pa.binary())
    inter = kernels.planar_to_interleaved(arr, 32, 32, 3).to_pylist()
    gray = kernels.planar_gray(arr, 1024).to_pylist()
    inv = kernels.invert(arr, 3072).to_pylist()
    sums = kernels.planar_checksums(arr, 1024).to_pylist()
    for img, a, g, i, s in zip(images, inter, gray, inv, sums):
        if img is None or len(img) != 3072:
            assert a is None and g is None and i is None and s is None
            continue
        px = np.frombuffer(img, np.uint8)
        assert a == px.reshape(3, 32, 32).transpose(1, 2, 0).tobytes()
        r, gg, b = (px[k * 1024 : (k + 1) * 1024].astype(np.int64) for k in range(3))
        lum = (19595 * r + 38470 * gg + 7471 * b + 32768) >> 16
        assert g == lum.astype(np.uint8).tobytes()
        assert i == (255 - px).tobytes()
        assert s == {"sum_luma": int(lum.sum()), "checksum": int((lum * np.arange(1, 1025)).sum())}


@settings(max_examples=30, deadline=None)
@given(planar_images(size=1024))
def test_scaling_is_exact_division(images):
    out = kernels.scale_bytes(pa.array(images, pa.binary())).to_pylist()
    for img, feats in zip(images, out):
        if img is None:
            assert feats is None
        else:
            assert feats == [v / 255.0 for v in img]


def _filtered(rows: np.ndarray, ftypes, bpp: int) -> bytes:
    """Encode rows with the given per-row filter types (a plain pixel-by-pixel encoder)."""
    out = bytearray()
    prior = np.zeros(rows.shape[1], np.int64)
    for line, ft in zip(rows.astype(np.int64), ftypes):
        enc = np.zeros_like(line)
        for i in range(len(line)):
            a = line[i - bpp] if i >= bpp else 0
            b = prior[i]
            c = prior[i - bpp] if i >= bpp else 0
            if ft == 0:
                pred = 0
            elif ft == 1:
                pred = a
            elif ft == 2:
                pred = b
            elif ft == 3:
                pred = (a + b) // 2
            else:
                p = a + b - c
                pa_, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa_ <= pb and pa_ <= pc else (b if pb <= pc else c)
            enc[i] = (line[i] - pred) % 256
        out.append(ft)
        out.extend(enc.astype(np.uint8).tobytes())
        prior = line
    return bytes(out)


@settings(max_examples=25, deadline=None)
@given(
    st.integers(1, 6),
    st.integers(1, 6),
    st.sampled_from([1, 3]),
    st.integers(0, 2**32 - 1),
    st.integers(1, 3),
)
def test_png_decode_any_filters_and_chunks(h, w, c, seed, chunks):
    rng = np.random.default_rng(seed)
    img = rng.integers(0, 256, size=(h, w * c), dtype=np.uint8)
    ftypes = rng.integers(0, 5, size=h).tolist()
    body = zlib.compress(_filtered(img, ftypes, c))
    cuts = sorted(rng.integers(0, len(body) + 1, size=chunks - 1).tolist())
    parts = [body[a:b] for a, b in zip([0, *cuts], [*cuts, len(body)])]
    header = struct.pack(">IIBBBBB", w, h, 8, 0 if c == 1 else 2, 0, 0, 0)
    blob = png.SIGNATURE + png._chunk(b"IHDR", header) + b"".join(png._chunk(b"IDAT", p) for p in parts) + png._chunk(b"IEND", b"")
    status, hh, ww, cc, data = png.decode_many([blob])
    assert (status[0], hh[0], ww[0], cc[0]) == ("ok", h, w, c)
    assert data[0] == img.tobytes()
    assert png.decode_many([png.encode(img.tobytes(), h, w, c)])[4][0] == img.tobytes()


def test_sql_functions_match_column_functions(spark, sf001):
    from tessera.functions.sql import register_image_functions
    from tessera.plans import batch_ingest

    names = register_image_functions(spark)
    assert {"png_gray_features", "planar_checksums", "png_decode"} <= set(names)
    batch_ingest.batch_rows(spark, sf001).createOrReplaceTempView("batch_rows_view")
    via_sql = spark.sql(
        "SELECT source, row_index, planar_checksums(planar).checksum AS c, image_invert(image_invert(planar)) = planar AS same "
        "FROM batch_rows_view"
    ).collect()
    direct = {(r.source, r.row_index): r.checksum for r in batch_ingest.image_checksums(spark, sf001).collect()}
    assert len(via_sql) == len(direct)
    assert all(r.same and direct[(r.source, r.row_index)] == r.c for r in via_sql)


def test_user_image_functions(spark):
    from pyspark.ml.functions import vector_to_array

    from tessera.functions.images import image_udf

    rng = np.random.default_rng(11)
    imgs = [rng.integers(0, 256, 3072, dtype=np.uint8).tobytes() for _ in range(5)]
    # made-up images for the test, one null and one of the wrong size
    df = spark.createDataFrame([(k, b) for k, b in enumerate(imgs)] + [(5, None), (6, b"abc")], "k int, planar binary")
    per_image = image_udf(lambda img: img[:, ::-1, :], returns="binary")
    batched = image_udf(lambda stack: 255 - stack, returns="binary", batched=True)
    means = image_udf(lambda img: img.reshape(3, -1).mean(axis=1) / 255.0, returns="vector")
    from pyspark.sql import functions as F

    vec = means("planar")
    cols = [per_image("planar").alias("a"), batched("planar").alias("b"), F.when(vec.isNotNull(), vector_to_array(vec)).alias("m")]
    out = {r.k: r for r in df.select("k", *cols).collect()}
    for k, b in enumerate(imgs):
        px = np.frombuffer(b, np.uint8).reshape(3, 32, 32)
        assert bytes(out[k].a) == px[:, ::-1, :].tobytes()
        assert bytes(out[k].b) == (255 - px).tobytes()
        assert np.allclose(out[k].m, px.reshape(3, -1).mean(axis=1) / 255.0)
    for k in (5, 6):
        assert out[k].a is None and out[k].b is None and out[k].m is None


def test_union_is_positional_and_keeps_duplicates(spark):
    from tessera.operators.union import union_all

    # made-up rows for the test
    a = spark.createDataFrame([(b"x", 1), (b"x", 1)], "image_data binary, label long")
    b = spark.createDataFrame([(2.5, b"y")], "score double, img binary").select("img", "score")
    out = union_all([a, b])
    assert out.columns == ["image_data", "label"]
    assert dict(out.dtypes)["label"] == "double"
    assert sorted((bytes(r.image_data), r.label) for r in out.collect()) == [(b"x", 1.0), (b"x", 1.0), (b"y", 2.5)]


def test_luma_and_decode_agree_with_pillow():
    """Runs only where Pillow is installed: its 'L' conversion and PNG decoder are the usual yardstick."""
    import io

    import pytest

    Image = pytest.importorskip("PIL.Image")
    rng = np.random.default_rng(5)
    rgb = rng.integers(0, 256, size=(32, 32, 3), dtype=np.uint8)
    ours = kernels.luma_of_planes(rgb[:, :, 0].ravel(), rgb[:, :, 1].ravel(), rgb[:, :, 2].ravel())
    theirs = np.asarray(Image.fromarray(rgb, "RGB").convert("L")).ravel()
    assert np.array_equal(ours, theirs)
    buf = io.BytesIO()
    Image.fromarray(rgb, "RGB").save(buf, format="PNG")
    assert png.decode_many([buf.getvalue()])[4][0] == rgb.tobytes()


def test_png_that_inflates_past_its_size_is_corrupt():
    import struct
    import zlib

    from tessera.functions import png

    # a made-up file that declares one pixel and holds ten million bytes
    header = struct.pack(">IIBBBBB", 1, 1, 8, 2, 0, 0, 0)
    blob = b"\x89PNG\r\n\x1a\n" + png._chunk(b"IHDR", header) + png._chunk(b"IDAT", zlib.compress(bytes(10_000_000))) + png._chunk(b"IEND", b"")
    assert png.decode_many([blob])[0] == ["corrupt"]


def test_label_above_64_bits_rejects_its_file():
    import pickle

    from tessera.sources.batch_files import validate_batch

    content = pickle.dumps({b"data": np.zeros((1, 3072), np.uint8), b"labels": [1 << 70]}, protocol=4)
    assert validate_batch(content)[:2] == ("rejected", "label_count")


def test_image_functions_run_on_short_slices(spark):
    """The pixels of a large Arrow batch are not worked on all at once."""
    from pyspark.sql import functions as F

    from tessera.functions.images import image_udf

    count = image_udf(lambda stack: np.full((len(stack), 1), len(stack)), returns="vector", shape=(1, 1, 1), batched=True)
    images = spark.range(1201).coalesce(1).select("id", F.unhex(F.lit("07")).alias("planar"))
    rows = images.select("id", count("planar").alias("n")).collect()
    assert [r.id for r in rows] == list(range(1201))
    assert max(r.n[0] for r in rows) <= 500
