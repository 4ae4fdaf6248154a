"""Stream jobs fed in chunks, interrupted, restarted and replayed must give the
same final tables as the batch jobs on the whole input."""

import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same, rows_of
from tessera.plans import deliveries, training, uploads
from tessera.plans.batch_ingest import ingest_batch_files_to
from tessera.session import read_table
from tessera.streaming import jobs


def land_chunks(folder, name, target, chunks=4):
    """Copy ``name`` into ``target`` as ``chunks`` files in stored order, oldest first."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-table.num_rows // chunks)
    for k in range(chunks):
        path = os.path.join(target, f"{name}-{k:04d}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    return f"{name}-*.parquet"


def forget_last_commit(checkpoint):
    """Drop the newest commit record, as if the job died after writing its last batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def run_interrupted(run, out):
    run(max_files=1, max_batches=2)
    run(max_files=1)
    forget_last_commit(os.path.join(out, "checkpoint"))
    return run(max_files=1)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return tmp_path_factory.mktemp("landing")


def test_hourly_accuracy(spark, odd, landing, tmp_path):
    glob = land_chunks(odd, "predictions", str(landing / "p"))
    out = str(tmp_path / "hourly")
    result = run_interrupted(lambda **kw: jobs.hourly_accuracy_to(spark, str(landing / "p"), glob, out, **kw), out)
    assert_same(result, odd, jobs.HOURLY_ACCURACY_SQL)


def test_class_counts_hourly(spark, odd, landing, tmp_path):
    glob = land_chunks(odd, "png_images", str(landing / "u"))
    out = str(tmp_path / "counts")
    result = run_interrupted(lambda **kw: jobs.class_counts_hourly_to(spark, str(landing / "u"), glob, out, **kw), out)
    assert_same(result, odd, jobs.CLASS_COUNTS_HOURLY_SQL)


def test_arrivals_daily(spark, odd, landing, tmp_path):
    glob = land_chunks(odd, "image_batches", str(landing / "b"))
    out = str(tmp_path / "daily")
    result = run_interrupted(lambda **kw: jobs.arrivals_daily_to(spark, str(landing / "b"), glob, out, **kw), out)
    assert_same(result, odd, jobs.BATCH_ARRIVALS_DAILY_SQL)


def test_upsert_stream(spark, odd, landing, tmp_path):
    glob = land_chunks(odd, "image_batches", str(landing / "b2"), chunks=5)
    out = str(tmp_path / "upsert")
    result = run_interrupted(lambda **kw: jobs.upsert_stream_to(spark, str(landing / "b2"), glob, out, **kw), out)
    assert_same(result, odd, deliveries.UPSERT_IMAGE_BATCHES_SQL)


def test_ingest_stream(spark, odd, landing, tmp_path):
    glob = land_chunks(odd, "batch_files", str(landing / "f"))
    out = str(tmp_path / "ingest")
    rows, quarantine = run_interrupted(lambda **kw: jobs.ingest_batch_files_stream_to(spark, str(landing / "f"), glob, out, **kw), out)
    whole, whole_q, _ = ingest_batch_files_to(read_table(spark, odd, "batch_files"), str(tmp_path / "batch"))
    cols = ["source", "row_index", "label", "planar"]
    assert rows_of(rows, cols) == rows_of(whole, cols)
    assert rows_of(quarantine, ["path", "reason"]) == rows_of(whole_q, ["path", "reason"])


def test_decode_stream(spark, odd, landing, tmp_path):
    glob = land_chunks(odd, "png_images", str(landing / "u2"))
    out = str(tmp_path / "decode")
    table, quarantine = run_interrupted(lambda **kw: jobs.decode_uploads_stream_to(spark, str(landing / "u2"), glob, out, **kw), out)
    whole, whole_q = uploads.gray_feature_table(spark, odd)
    assert rows_of(table, ["image_id", "label", "features"]) == rows_of(whole, ["image_id", "label", "features"])
    assert rows_of(quarantine, ["image_id", "reason"]) == rows_of(whole_q, ["image_id", "reason"])


def test_score_stream(spark, odd, landing, tmp_path):
    from tessera.operators import featurize as ft

    model_path = str(tmp_path / "model")
    model = training.train_scoring_pipeline(ft.labelled(uploads.build_gray_feature_table(spark, odd)), model_path)
    glob = land_chunks(odd, "png_images", str(landing / "u3"))
    out = str(tmp_path / "score")
    scores, quarantine = run_interrupted(
        lambda **kw: jobs.score_uploads_stream_to(spark, model_path, str(landing / "u3"), glob, out, **kw), out
    )
    whole = training.score_uploads(model, ft.unique_uploads(read_table(spark, odd, "png_images"), ["image_id", "image_data"]))
    assert rows_of(scores, ["image_id", "prediction"]) == rows_of(whole, ["image_id", "prediction"])
    for r in scores.collect():
        assert abs(sum(r.probability) - 1) < 1e-9 and r.prediction == max(range(10), key=lambda k: (r.probability[k], -k))


def test_ingest_landing_folder_stream(spark, odd, tmp_path):
    """Batch files written to a landing folder one by one stream in oldest first."""
    root = tmp_path / "landing"
    records = pq.read_table(f"{odd}/batch_files.parquet").to_pylist()
    for k, rec in enumerate(sorted(records, key=lambda r: r["modificationTime"])):
        target = root / rec["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(rec["content"])
        os.utime(target, (1_700_000_000 + k, 1_700_000_000 + k))
    out = str(tmp_path / "ingest")
    rows, quarantine = run_interrupted(lambda **kw: jobs.ingest_landing_stream_to(spark, str(root), out, **{**kw, "max_files": 3}), out)
    whole, whole_q, _ = ingest_batch_files_to(read_table(spark, odd, "batch_files"), str(tmp_path / "batch"))
    cols = ["source", "row_index", "label", "planar"]
    assert rows_of(rows, cols) == rows_of(whole, cols)
    assert rows_of(quarantine, ["path", "reason"]) == rows_of(whole_q, ["path", "reason"])


@pytest.mark.parametrize("job, table, key", [
    (jobs.ingest_batch_files_stream, "batch_files", ["source", "row_index", "label", "planar"]),
    (jobs.stream_batch_arrivals_daily, "image_batches", ["day", "deliveries", "images", "sources"]),
    (jobs.stream_class_counts_hourly, "png_images", ["window_start", "label", "n"]),
    (jobs.stream_decode_uploads, "png_images", ["image_id", "features"]),
    (jobs.stream_hourly_accuracy, "predictions", ["run_id", "window_start", "n", "n_correct"]),
    (jobs.stream_upsert_image_batches, "image_batches", ["source", "row_index", "batch_id", "label", "planar"]),
    (jobs.stream_score_uploads, "png_images", ["image_id"]),
])
def test_tables_of_many_files(spark, odd, tmp_path, job, table, key):
    """A table may be a folder of files; the stream reads them all."""
    land_chunks(odd, table, str(tmp_path / f"{table}.parquet"))
    assert rows_of(job(spark, str(tmp_path)), key) == rows_of(job(spark, odd), key)
