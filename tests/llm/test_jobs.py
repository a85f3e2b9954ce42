"""The columns that jobs derive from the results of their operations."""

import hashlib
import zlib

from complake.llm import jobs, secretscan


def test_counts_and_digest_of_secrets(spark, data_dir):
    folder = f"{data_dir}/sf0.01"  # the smallest one with credentials
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = jobs.document_secrets(spark, folder).collect()
    assert len(found) == len(texts) and sum(r.n_assign + r.n_access + r.n_hex for r in found) > 0
    for row in found:
        order = ("assign", "access", "hex")
        spans = sorted(secretscan.pattern_spans(texts[row.doc_id]), key=lambda s: (s[0], order.index(s[2])))
        listed = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in order] == [sum(s[2] == k for s in spans) for k in order]
        assert set(listed) <= set(row.spans.split(",")) | {""}


def test_held_out_rows_and_predictions_of_quality(spark, data_dir):
    for row in jobs.document_quality(spark, f"{data_dir}/sf0.001").collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.5)


def test_length_of_page_texts(spark, data_dir):
    found = jobs.page_texts(spark, f"{data_dir}/sf0.001").collect()
    assert found and all(r.n_chars == len(r.text) for r in found)
