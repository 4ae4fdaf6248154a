import io
import pickle

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.plans import batch_ingest as jobs
from tessera.session import read_table
from tessera.sources import batch_files as bf


def brute_rows(folder):
    """Expected image rows, parsed directly with the same allow-list rule."""
    rows = []
    for rec in pq.read_table(f"{folder}/batch_files.parquet").to_pylist():
        if not bf.BATCH_NAME.search(rec["path"]):
            continue
        status, _, data, labels = bf.validate_batch(rec["content"])
        if status == "ok":
            for i in range(data.shape[0]):
                rows.append((rec["path"], i, int(labels[i]), data[i].tobytes()))
    return rows


def luma(planar):
    a = np.frombuffer(planar, dtype=np.uint8).astype(np.int64)
    r, g, b = a[:1024], a[1024:2048], a[2048:]
    return (19595 * r + 38470 * g + 7471 * b + 32768) >> 16


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_direct_parse(spark, request, folder, tmp_path):
    tables = request.getfixturevalue(folder)
    rows, quarantine, report = jobs.ingest_batch_files_to(read_table(spark, tables, "batch_files"), str(tmp_path / "ingest"))
    got = sorted((r.source, r.row_index, r.label, bytes(r.planar)) for r in rows.collect())
    assert got == sorted(brute_rows(tables))
    rejected = {r.path: r.reason for r in report.collect() if r.status == "rejected"}
    assert {r.path: r.reason for r in quarantine.collect()} == rejected


def test_quarantine_reasons(spark, odd):
    report = {r.path.rsplit("/", 2)[-1] if "resend" not in r.path else "resend/" + r.path.rsplit("/", 1)[-1]: (r.status, r.reason, r.n_rows)
              for r in jobs.batch_file_quarantine(spark, odd).collect()}
    assert report["batches.meta"] == ("not_batch", None, None)
    assert report["readme.html"] == ("not_batch", None, None)
    reasons = {v[1] for v in report.values() if v[0] == "rejected"}
    assert reasons == {"unsafe_pickle", "unreadable", "missing_key", "bad_shape", "label_count"}
    assert ("ok", None, 0) in report.values()


class Boom:
    def __reduce__(self):
        return (print, ("this must never run",))


def test_unsafe_pickle_is_refused_without_running(capsys):
    # made-up hostile pickle for the test
    blob = pickle.dumps({b"data": np.zeros((1, 3072), np.uint8), b"labels": [Boom()]})
    assert bf.validate_batch(blob)[:2] == ("rejected", "unsafe_pickle")
    assert "must never run" not in capsys.readouterr().out


def test_validation_rules():
    good = pickle.dumps({b"data": np.zeros((2, 3072), np.uint8), b"labels": [0, 11], b"extra": 1}, protocol=2)
    assert bf.validate_batch(good)[:2] == ("ok", None)
    assert bf.validate_batch(good[:-5])[1] == "unreadable"
    assert bf.validate_batch(pickle.dumps({b"data": np.zeros((2, 3072), np.uint8)}))[1] == "missing_key"
    assert bf.validate_batch(pickle.dumps({b"data": np.zeros((2, 3071), np.uint8), b"labels": [1, 2]}))[1] == "bad_shape"
    assert bf.validate_batch(pickle.dumps({b"data": np.zeros((2, 3072), np.int16), b"labels": [1, 2]}))[1] == "bad_shape"
    assert bf.validate_batch(pickle.dumps({b"data": np.zeros((2, 3072), np.uint8), b"labels": [1]}))[1] == "label_count"
    empty = pickle.dumps({b"data": np.zeros((0, 3072), np.uint8), b"labels": []})
    assert bf.validate_batch(empty)[:2] == ("ok", None)


def test_checksums_layout_and_invert(spark, sf001):
    expected = {(s, i): (lab, p) for s, i, lab, p in brute_rows(sf001)}
    for r in jobs.image_checksums(spark, sf001).collect():
        lab, p = expected[(r.source, r.row_index)]
        L = luma(p)
        assert r.label == lab
        assert r.sum_luma == int(L.sum())
        assert r.checksum == int((L * np.arange(1, 1025)).sum())
    for r in jobs.planar_to_interleaved(spark, sf001).collect():
        _, p = expected[(r.source, r.row_index)]
        want = np.frombuffer(p, np.uint8).reshape(3, 32, 32).transpose(1, 2, 0).tobytes()
        assert (r.height, r.width, r.channels) == (32, 32, 3) and bytes(r.data) == want
    for r in jobs.map_images_invert(spark, sf001).collect():
        _, p = expected[(r.source, r.row_index)]
        assert bytes(255 - np.frombuffer(bytes(r.inverted), np.uint8)) == p


def test_encode_png_table_decodes_to_planar(spark, sf001):
    from tessera.functions import png

    expected = {(s, i): p for s, i, _, p in brute_rows(sf001)}
    rows = jobs.encode_png_table(spark, sf001).collect()
    assert len(rows) == len(expected)
    st, h, w, c, data = png.decode_many([bytes(r.image_data) for r in rows])
    for r, s, hh, ww, cc, d in zip(rows, st, h, w, c, data):
        assert (s, hh, ww, cc) == ("ok", 32, 32, 3)
        planar = np.frombuffer(d, np.uint8).reshape(32, 32, 3).transpose(2, 0, 1).tobytes()
        assert planar == expected[(r.source, r.row_index)]


def test_label_names_and_resends(spark, odd):
    names = jobs.read_label_names(spark, odd).collect()
    assert sorted(r.label for r in names) == list(range(10))
    originals = {}
    for rec in pq.read_table(f"{odd}/batch_files.parquet").to_pylist():
        try:
            originals[rec["path"]] = list(bf.safe_load(rec["content"])[b"labels"])
        except Exception:
            pass
    want = set()
    for path, new in originals.items():
        if "/resend/" in path:
            orig = path.replace("/resend/", "/")
            if orig in originals:
                old = originals[orig]
                for i in range(max(len(old), len(new))):
                    a = old[i] if i < len(old) else None
                    b = new[i] if i < len(new) else None
                    if a != b:
                        want.add((orig, i, a, b))
    got = {(r.path, r.row_index, r.old_label, r.new_label) for r in jobs.resend_label_changes(spark, odd).collect()}
    assert got == want and want


def test_invalid_labels_and_union(spark, odd):
    bad = jobs.invalid_labels(spark, odd).collect()
    assert all(r.reason == ("missing" if r.label is None else "out_of_range") for r in bad)
    assert {r.origin for r in bad} == {"upload", "batch"}
    union = jobs.union_image_sources(spark, odd)
    n_files = jobs.batch_rows(spark, odd).count()
    from tessera.plans import deliveries

    n_landed = deliveries.land_image_batches(spark, odd).count()
    assert union.count() == n_files + n_landed


def test_batch_label_distribution(spark, odd):
    import collections

    want = collections.Counter((s, lab) for s, _, lab, _ in brute_rows(odd))
    rows = jobs.batch_label_distribution(spark, odd).collect()
    assert {(r.source, r.label): r.n for r in rows} == dict(want)
    per_file = collections.defaultdict(float)
    for r in rows:
        per_file[r.source] += r.share
    assert all(abs(v - 1) < 1e-9 for v in per_file.values())


def test_disallowed_global_wins_over_a_broken_stream():
    import collections

    # made-up pickles for the test: a bad global followed by a cut-off stream
    bad = pickle.dumps({b"data": np.zeros((1, 3072), np.uint8), b"labels": [1], b"meta": collections.OrderedDict()}, protocol=4)
    assert bf.validate_batch(bad[: len(bad) - 3])[:2] == ("rejected", "unsafe_pickle")
    assert bf.validate_batch(pickle.dumps(collections.OrderedDict(), protocol=2))[:2] == ("rejected", "unsafe_pickle")
    good = pickle.dumps({b"data": np.zeros((2, 3072), np.uint8), b"labels": [0, 1]}, protocol=2)
    assert all(g in bf.ALLOWED_GLOBALS for g in bf.named_globals(good))
    assert bf.validate_batch(good)[:2] == ("ok", None)


def test_landing_folder_scan_matches_table(spark, odd, tmp_path):
    """Batch files written to disk and listed with binaryFile scan like the table rows."""
    root = tmp_path / "landing"
    for rec in pq.read_table(f"{odd}/batch_files.parquet").to_pylist():
        target = root / rec["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(rec["content"])
    listed = bf.read_landing(spark, str(root))
    assert sorted(r.path for r in listed.select("path").collect()) == sorted(
        r["path"] for r in pq.read_table(f"{odd}/batch_files.parquet").to_pylist()
    )
    got = sorted((r.source, r.row_index, r.label, bytes(r.planar)) for r in bf.batch_images(bf.scan_batch_files(listed)).collect())
    assert got == sorted(brute_rows(odd))


def test_relative_paths_cut_at_the_first_root(spark):
    # made-up listing paths for the test, with the root's name repeated deeper down
    df = spark.createDataFrame([("file:/data/x/a/x/data_batch_1",), ("file:/data/x/b/c",)], "path string")
    got = [r.p for r in df.select(bf.relative_to("path", "/data/x").alias("p")).collect()]
    assert got == ["a/x/data_batch_1", "b/c"]


def test_invalid_labels_exact(spark, odd):
    want = set()
    seen = set()
    for r in pq.read_table(f"{odd}/png_images.parquet").to_pylist():
        if r["image_id"] in seen:
            continue
        seen.add(r["image_id"])
        lab = r["label"]
        if lab is None or not 0 <= lab <= 9:
            want.add(("upload", str(r["image_id"]), lab, "missing" if lab is None else "out_of_range"))
    for source, i, lab, _ in brute_rows(odd):
        if not 0 <= lab <= 9:
            want.add(("batch", f"{source}#{i}", lab, "out_of_range"))
    got = {(r.origin, r.ref, r.label, r.reason) for r in jobs.invalid_labels(spark, odd).collect()}
    assert got == want
