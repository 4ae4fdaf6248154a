"""Physical plans keep the scans narrow: only the columns a job needs are read."""

import re

from tessera.plans import model_quality, uploads


def read_schemas(df, capsys):
    df.explain(mode="formatted")
    return re.findall(r"ReadSchema: (struct<.*>)", capsys.readouterr().out)


def test_accuracy_report_does_not_read_probabilities(spark, sf001, capsys):
    schemas = read_schemas(model_quality.accuracy_by_run(spark, sf001), capsys)
    assert schemas and all("probability" not in s for s in schemas)
    schemas = read_schemas(model_quality.log_loss_by_run(spark, sf001), capsys)
    assert any("probability" in s for s in schemas)


def test_upload_reports_read_only_what_they_use(spark, sf001, capsys):
    for job in (uploads.png_decode_report, uploads.luma_histogram_by_class, uploads.duplicate_image_content):
        for schema in read_schemas(job(spark, sf001), capsys):
            assert "uploaded_at" not in schema and "path:" not in schema
