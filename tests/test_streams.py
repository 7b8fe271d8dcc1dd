"""Tests for streaming jobs interrupted mid-batch and input files that arrive between runs."""

from __future__ import annotations

import json

import pytest
from shelfscan.jobs import streams
from shelfscan.sources.tables import read_table
from tests.awkward_tables import write_table
from tests.support import settings


def test_state_store_defaults_to_rocksdb(spark, given, tmp_path, output):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with settings(spark, {provider_key: ""}):
        spark.conf.unset(provider_key)
        streams.stream_search_traffic(
            spark, given(text_searches=[{"search_id": 1}]), output
        )
    assert "RocksDB" in (tmp_path / "output/checkpoint/offsets/0").read_text()


def test_late_arriving_writes_are_applied_in_write_id_order(spark, tmp_path):
    def ingest_writes(file_name, *writes):
        rows = [
            {
                "index_name": "shop",
                "index_type": "t",
                "write_id": write_id,
                "doc_id": doc_id,
                "op": op,
                "payload": json.dumps(payload),
            }
            for write_id, doc_id, op, payload in writes
        ]
        write_table(
            tmp_path / "doc_writes.parquet", "doc_writes", rows, file_name=file_name
        )
        store_df = streams.stream_apply_writes(
            spark, str(tmp_path), str(tmp_path / "output")
        )
        return sorted(
            store_df.select("doc_id", "last_write_id", "title", "status").collect()
        )

    write_table(tmp_path, "stored_docs", [])
    (tmp_path / "doc_writes.parquet").mkdir()
    assert (
        ingest_writes(
            "first",
            (5, "gone", "delete", None),
            (6, "kept", "update", {"doc": {"status": "live"}}),
        )
        == []
    )
    rows_after_late_writes = ingest_writes(
        "second",
        (1, "gone", "save", {"title": "old"}),
        (2, "kept", "save", {"title": "new"}),
    )
    assert rows_after_late_writes == [("kept", 6, "new", "live")]
