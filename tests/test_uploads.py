import collections
import hashlib
import os
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.functions import png
from tessera.functions.keys import KEYED_TRAIN_THRESHOLD
from tessera.plans import datasets, uploads


def unique_rows(folder):
    seen = {}
    for r in pq.read_table(f"{folder}/png_images.parquet").to_pylist():
        seen.setdefault(r["image_id"], r)
    return seen


def decoded(folder):
    rows = unique_rows(folder)
    ids = list(rows)
    st, h, w, c, d = png.decode_many([rows[i]["image_data"] for i in ids])
    return {i: (rows[i], st[k], h[k], w[k], c[k], d[k]) for k, i in enumerate(ids)}


def luma(data, channels):
    px = np.frombuffer(data, np.uint8).astype(np.int64)
    if channels == 1:
        return px
    rgb = px.reshape(-1, 3)
    return (19595 * rgb[:, 0] + 38470 * rgb[:, 1] + 7471 * rgb[:, 2] + 32768) >> 16


def keyed_h(image_id):
    return int(hashlib.md5(f"42:{image_id}".encode()).hexdigest()[:8], 16)


def test_decoder_agrees_with_spark_image_source(spark, sf001, tmp_path):
    """Spark's own image reader (BGR order) decodes the same pixels."""
    dec = decoded(sf001)
    folder = tmp_path / "pngs"
    folder.mkdir()
    wanted = {}
    for image_id, (row, st, h, w, c, d) in dec.items():
        if st == "ok":
            (folder / f"{image_id}.png").write_bytes(row["image_data"])
            wanted[image_id] = (h, w, c, d)
    imgs = spark.read.format("image").load(str(folder)).select("image.origin", "image.height", "image.width", "image.nChannels", "image.data").collect()
    assert len(imgs) == len(wanted)
    for r in imgs:
        image_id = int(os.path.basename(r.origin).split(".")[0])
        h, w, c, d = wanted[image_id]
        assert (r.height, r.width, r.nChannels) == (h, w, c)
        got = np.frombuffer(bytes(r.data), np.uint8).reshape(h, w, c)
        if c == 3:
            got = got[:, :, ::-1]
        assert got.tobytes() == d


def test_all_row_filters_and_bad_inputs():
    rng = np.random.default_rng(7)
    img = rng.integers(0, 256, size=(5, 4, 3), dtype=np.uint8)
    import zlib

    def build(raw_rows, ctype=2, chunks=1):
        header = struct.pack(">IIBBBBB", 4, 5, 8, ctype, 0, 0, 0)
        body = zlib.compress(raw_rows)
        parts = [body[i::chunks] for i in range(chunks)] if chunks == 1 else [body[: len(body) // 2], body[len(body) // 2 :]]
        return png.SIGNATURE + png._chunk(b"IHDR", header) + b"".join(png._chunk(b"IDAT", p) for p in parts) + png._chunk(b"IEND", b"")

    def filt(rows, ftype, bpp=3):
        out = bytearray()
        prior = np.zeros(rows.shape[1], np.int64)
        for line in rows.astype(np.int64):
            res = np.zeros_like(line)
            for i in range(len(line)):
                a = line[i - bpp] if i >= bpp else 0
                b = prior[i]
                cc = prior[i - bpp] if i >= bpp else 0
                if ftype == 0:
                    pred = 0
                elif ftype == 1:
                    pred = a
                elif ftype == 2:
                    pred = b
                elif ftype == 3:
                    pred = (a + b) // 2
                else:
                    p = a + b - cc
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - cc)
                    pred = a if pa <= pb and pa <= pc else (b if pb <= pc else cc)
                res[i] = (line[i] - pred) % 256
            out.append(ftype)
            out.extend(res.astype(np.uint8).tobytes())
            prior = line
        return bytes(out)

    rows = img.reshape(5, 12)
    blobs = [build(filt(rows, t)) for t in range(5)]
    # Paeth rows split over two IDAT chunks
    blobs.append(build(filt(rows, 4), chunks=2))
    st, h, w, c, d = png.decode_many(blobs)
    assert st == ["ok"] * 6
    assert all(x == img.tobytes() for x in d)
    good = blobs[0]
    bad_crc = good[:-5] + bytes([good[-5] ^ 1]) + good[-4:]
    truncated = good[: len(good) - 10]
    rgba = build(bytes(5 * (1 + 16)), ctype=6)
    st, *_ = png.decode_many([bad_crc, truncated, b"not a png", None, rgba])
    assert st == ["corrupt", "corrupt", "corrupt", "null", "unsupported"]


def test_encode_round_trip_gray_and_rgb():
    rng = np.random.default_rng(3)
    for c in (1, 3):
        px = rng.integers(0, 256, size=(7, 9, c), dtype=np.uint8).tobytes()
        st, h, w, cc, d = png.decode_many([png.encode(px, 7, 9, c)])
        assert (st[0], h[0], w[0], cc[0], d[0]) == ("ok", 7, 9, c, px)


def test_luma_known_values(spark):
    from tessera.functions import kernels

    # (R, G, B) -> L for the fixed-point weights
    cases = [((0, 0, 0), 0), ((255, 255, 255), 255), ((255, 0, 0), 76), ((0, 255, 0), 150), ((0, 0, 255), 29), ((10, 20, 30), 18), ((0, 0, 250), 28)]
    r = np.array([c[0][0] for c in cases])
    g = np.array([c[0][1] for c in cases])
    b = np.array([c[0][2] for c in cases])
    assert kernels.luma_of_planes(r, g, b).tolist() == [c[1] for c in cases]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_and_gray_match_brute_force(spark, request, folder):
    tables = request.getfixturevalue(folder)
    dec = decoded(tables)
    got = {r.image_id: r for r in uploads.decode_png(spark, tables).collect()}
    assert set(got) == set(dec)
    for i, (_, st, h, w, c, d) in dec.items():
        r = got[i]
        assert (r.status, r.height, r.width, r.channels) == (st, h, w, c)
        assert (bytes(r.data) if r.data is not None else None) == d
    gray = {r.image_id: r for r in uploads.to_grayscale(spark, tables).collect()}
    assert set(gray) == {i for i, v in dec.items() if v[1] == "ok"}
    for i, r in gray.items():
        _, _, h, w, c, d = dec[i]
        assert bytes(r.gray) == luma(d, c).astype(np.uint8).tobytes()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    dec = decoded(tables)
    table, quarantine = uploads.gray_feature_table(spark, tables)
    rows = {r.image_id: r for r in table.collect()}
    keep = {i for i, v in dec.items() if v[1] == "ok" and v[2] == 32 and v[3] == 32}
    assert set(rows) == keep
    assert {r.image_id for r in quarantine.collect()} == set(dec) - keep
    for i in keep:
        row, _, h, w, c, d = dec[i]
        L = luma(d, c)
        assert rows[i].label == row["label"]
        assert rows[i].features == [v / 255.0 for v in L.tolist()]
        st, gh, gw, gc, gd = png.decode_many([bytes(rows[i].grayscale_data)])
        assert (st[0], gh[0], gw[0], gc[0]) == ("ok", 32, 32, 1) and gd[0] == L.astype(np.uint8).tobytes()
    rgb = {r.image_id: r for r in uploads.build_rgb_feature_table(spark, tables).collect()}
    keep_rgb = {i for i in keep if dec[i][4] == 3}
    assert set(rgb) == keep_rgb
    for i in keep_rgb:
        d = dec[i][5]
        assert rgb[i].features == [v / 255.0 for v in d]


@pytest.fixture(scope="module")
def reuploaded(tmp_path_factory, odd):
    """The odd uploads plus re-uploads of three images' bytes under new ids (rows made up for the test)."""
    import pyarrow as pa

    table = pq.read_table(f"{odd}/png_images.parquet")
    rows = table.to_pylist()
    extra = []
    for k, r in enumerate([r for r in rows if r["image_data"] is not None][:3]):
        extra.append(dict(r, image_id=r["image_id"] + 10**12 + k, path=r["path"] + ".again"))
    extra.append(dict(extra[0], image_id=extra[0]["image_id"] + 7))
    folder = tmp_path_factory.mktemp("reuploaded")
    pq.write_table(pa.Table.from_pylist(rows + extra, schema=table.schema), folder / "png_images.parquet")
    return str(folder)


def test_reports(spark, reuploaded):
    odd = reuploaded
    dec = decoded(odd)
    report = collections.Counter()
    for row, st, h, w, c, d in dec.values():
        report[(row["source"], st, c, h, w)] += 1
    got = {(r.source, r.status, r.channels, r.height, r.width): r.n for r in uploads.png_decode_report(spark, odd).collect()}
    assert got == dict(report)

    content = collections.defaultdict(list)
    for i, (row, st, h, w, c, d) in dec.items():
        if st == "ok":
            content[(h, w, c, d)].append(i)
    want = {i: (min(ids), len(ids)) for ids in content.values() if len(ids) > 1 for i in ids}
    got = {r.image_id: (r.group_id, r.group_size) for r in uploads.duplicate_image_content(spark, odd).collect()}
    assert got == want and want

    n_ok = sum(1 for v in dec.values() if v[1] == "ok")
    est = uploads.approx_distinct_images(spark, odd).first()
    assert est.n_images == n_ok
    assert abs(est.distinct_estimate - len(content)) <= max(2, 0.05 * len(content))
    assert est.distinct_estimate <= est.n_images


def test_class_statistics(spark, odd):
    dec = decoded(odd)
    means = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    hist = collections.Counter()
    for row, st, h, w, c, d in dec.values():
        lab = row["label"]
        if st != "ok" or (h, w) != (32, 32) or lab is None or not 0 <= lab <= 9:
            continue
        for v in luma(d, c).tolist():
            hist[(lab, v)] += 1
        if c == 3:
            px = np.frombuffer(d, np.uint8).reshape(-1, 3).astype(np.int64)
            m = means[lab]
            m[0] += 1
            m[1] += px[:, 0].sum()
            m[2] += px[:, 1].sum()
            m[3] += px[:, 2].sum()
            m[4] += px.shape[0]
    got = {r.label: r for r in uploads.channel_means_by_class(spark, odd).collect()}
    assert set(got) == set(means)
    for lab, (n, r, g, b, p) in means.items():
        assert got[lab].n_images == n
        assert abs(got[lab].mean_r - r / p) < 1e-9 and abs(got[lab].mean_g - g / p) < 1e-9 and abs(got[lab].mean_b - b / p) < 1e-9
    got_h = {(r.label, r.value): r.n_pixels for r in uploads.luma_histogram_by_class(spark, odd).collect()}
    assert got_h == dict(hist)
    for r in uploads.approx_luma_quantiles_by_class(spark, odd).collect():
        counts = {v: n for (lab, v), n in hist.items() if lab == r.label}
        total = sum(counts.values())
        le = sum(n for v, n in counts.items() if v <= r.value) / total
        lt = sum(n for v, n in counts.items() if v < r.value) / total
        assert r.value in counts and le >= r.q - 0.01 and lt <= r.q + 0.01


def test_splits_and_samples(spark, odd):
    dec = decoded(odd)
    eligible = {i: v[0]["label"] for i, v in dec.items() if v[1] == "ok" and (v[2], v[3]) == (32, 32) and v[0]["label"] is not None and 0 <= v[0]["label"] <= 9}
    keyed = {r.image_id: (r.h, r.split) for r in datasets.split_dataset_keyed(spark, odd).collect()}
    assert set(keyed) == set(eligible)
    for i, (h, split) in keyed.items():
        assert h == keyed_h(i) and split == ("train" if h < KEYED_TRAIN_THRESHOLD else "test")
    rnd = datasets.split_dataset_random(spark, odd).collect()
    assert sorted(r.image_id for r in rnd) == sorted(eligible)
    again = {r.image_id: r.split for r in datasets.split_dataset_random(spark, odd).repartition(3).collect()}
    assert again == {r.image_id: r.split for r in rnd}
    bal = datasets.class_balance_by_split(spark, odd).collect()
    assert sum(r.n for r in bal) == len(eligible)
    for split in ("train", "test"):
        assert abs(sum(r.share for r in bal if r.split == split) - 1) < 1e-9
    sample = datasets.stratified_sample_by_class(spark, odd).collect()
    assert len({r.image_id for r in sample}) == len(sample)
    assert all(eligible[r.image_id] == r.label for r in sample)


def test_overlap_and_stats(spark, reuploaded):
    odd = reuploaded
    dec = decoded(odd)
    eligible = {i: v for i, v in dec.items() if v[1] == "ok" and (v[2], v[3]) == (32, 32) and v[0]["label"] is not None and 0 <= v[0]["label"] <= 9}
    want = set()
    for a, va in eligible.items():
        for b, vb in eligible.items():
            if keyed_h(a) < KEYED_TRAIN_THRESHOLD <= keyed_h(b) and va[2:] == vb[2:]:
                want.add((a, b, va[0]["label"], vb[0]["label"]))
    got = {tuple(r) for r in uploads.train_test_overlap(spark, odd).collect()}
    assert got == want
    stats = {r.position: r for r in datasets.gray_feature_stats(spark, odd).collect()}
    train = [luma(v[5], v[4]) / 255.0 for i, v in eligible.items() if keyed_h(i) < KEYED_TRAIN_THRESHOLD]
    m = np.stack(train)
    assert len(stats) == 1024
    for p in (0, 17, 1023):
        assert stats[p].n == len(train)
        assert abs(stats[p].mean - m[:, p].mean()) < 1e-12
        assert abs(stats[p].stddev - m[:, p].std(ddof=1)) < 1e-9
        assert stats[p].min == m[:, p].min() and stats[p].max == m[:, p].max()


def test_sql_functions(spark, odd):
    table = {r.image_id: r.features for r in uploads.build_gray_feature_table(spark, odd).collect()}
    rows = uploads.sql_image_functions(spark, odd).collect()
    assert len(rows) == len(unique_rows(odd))
    for r in rows:
        assert r.features == table.get(r.image_id)


def test_rgb_feature_stats(spark, odd):
    dec = decoded(odd)
    train = [
        np.frombuffer(v[5], np.uint8) / 255.0
        for i, v in dec.items()
        if v[1] == "ok" and (v[2], v[3], v[4]) == (32, 32, 3) and v[0]["label"] is not None and 0 <= v[0]["label"] <= 9
        and keyed_h(i) < KEYED_TRAIN_THRESHOLD
    ]
    m = np.stack(train)
    stats = {r.position: r for r in datasets.rgb_feature_stats(spark, odd).collect()}
    assert len(stats) == 3072
    for p in (0, 1, 2, 1500, 3071):
        assert stats[p].n == len(train)
        assert abs(stats[p].mean - m[:, p].mean()) < 1e-12
        assert abs(stats[p].stddev - m[:, p].std(ddof=1)) < 1e-9


def test_normalize_pixels_any_size(spark, odd):
    dec = decoded(odd)
    rows = {r.image_id: r for r in uploads.normalize_pixels(spark, odd).collect()}
    assert set(rows) == {i for i, v in dec.items() if v[1] == "ok"}
    for i, r in rows.items():
        _, _, h, w, c, d = dec[i]
        assert (r.height, r.width) == (h, w)
        assert r.pixels == [v / 255.0 for v in luma(d, c).tolist()]


def test_train_test_leakage(spark, reuploaded):
    dec = decoded(reuploaded)
    eligible = {i: v for i, v in dec.items() if v[1] == "ok" and (v[2], v[3]) == (32, 32) and v[0]["label"] is not None and 0 <= v[0]["label"] <= 9}
    train_contents = {v[2:] for i, v in eligible.items() if keyed_h(i) < KEYED_TRAIN_THRESHOLD}
    test = [v for i, v in eligible.items() if keyed_h(i) >= KEYED_TRAIN_THRESHOLD]
    r = uploads.train_test_leakage(spark, reuploaded).first()
    assert r.n_test == len(test)
    assert r.n_leaked == sum(1 for v in test if v[2:] in train_contents)
    overlap_ids = {row.test_image_id for row in uploads.train_test_overlap(spark, reuploaded).collect()}
    assert r.n_leaked == len(overlap_ids)


def test_random_split_and_sample_stay_within_bounds(spark):
    """At sf0.1 the seeded split and sample stay within four standard deviations, overall and per class."""
    import collections
    import math

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = {r.image_id: r.label for r in uploads.eligible_gray(spark, tables, fields=()).collect()}
    split = {r.image_id: r.split for r in datasets.split_dataset_random(spark, tables).collect()}
    assert set(split) == set(labels)
    n = len(labels)
    n_test = sum(1 for s in split.values() if s == "test")
    assert abs(n_test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)
    per_class = collections.Counter(labels.values())
    test_per_class = collections.Counter(labels[i] for i, s in split.items() if s == "test")
    for c, n_c in per_class.items():
        assert abs(test_per_class[c] - 0.2 * n_c) <= 4 * math.sqrt(0.16 * n_c) + 1
    kept = collections.Counter(r.label for r in datasets.stratified_sample_by_class(spark, tables).collect())
    for c, n_c in per_class.items():
        assert abs(kept[c] - 0.1 * n_c) <= 4 * math.sqrt(0.09 * n_c) + 1
