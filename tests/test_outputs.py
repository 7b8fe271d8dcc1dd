"""Tests for published job outputs and recovery after a restart."""

from __future__ import annotations

import json
import os
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import assert_true, col, expr
from pyspark.sql.types import StructType

from shelfscan import MappingError, cli
from shelfscan.jobs import (
    lookups,
    quality,
    requests,
    schemas,
    statistics,
    text_searches,
    writes,
)
from shelfscan.operators import responses
from shelfscan.operators.mappings import parse_declared_schema, extend_schema
from shelfscan.schema import KEYWORD
from shelfscan.sources.tables import read_table
from shelfscan.sources.versions import IncrementalTable, VersionedTable
from shelfscan.sources.workspace import Workspace
from tests.awkward_tables import write_table
from tests.support import (
    assert_same_rows,
    counted_jobs,
    get_initial_plan,
    stopped_at_write,
)


def test_failed_write_leaves_previous_version_readable(spark, output):
    table = VersionedTable(spark, output)
    table.publish(spark.range(3), "first")
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            spark.range(99).filter(assert_true(col("id") < 90, "stopped").isNull()),
            "second",
        )
    assert table.read().count() == 3
    table.publish(spark.range(5), "second")
    assert [
        spark.read.parquet(version.path).count() for version in table.newest_first()
    ] == [5, 3]


def test_incremental_table_appends_are_idempotent_across_compaction(spark, output):
    table = IncrementalTable(
        spark,
        output,
        "n bigint",
        lambda df: df.selectExpr("sum(n) AS n"),
        compact_every=2,
    )
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.append(spark.sql(f"SELECT {10**batch_id}L AS n"), batch_id)
    assert [
        table.read(before_batch_id).first().n for before_batch_id in (0, 2, 3, None)
    ] == [None, 11, 111, 1111]
    assert table.unmerged().count() == 2


def test_restart_is_idempotent_and_reuses_completed_tables(spark, awkward, output):
    with stopped_at_write("term_counts", after=1):
        statistics.refresh_term_statistics(spark, awkward.folder, output)
    resumed, repeated = (
        statistics.refresh_term_statistics(spark, awkward.folder, output).collect()
        for _ in range(2)
    )
    assert_same_rows(
        resumed, statistics.refresh_term_statistics(spark, awkward.folder).collect()
    )
    assert_same_rows(repeated, resumed)
    assert len(list(VersionedTable(spark, f"{output}/term_counts").newest_first())) == 2


def test_files_arriving_mid_run_are_not_marked_processed(spark, tmp_path, output):
    spark.range(1).write.parquet(f"{tmp_path}/numbers.parquet")
    first_workspace = Workspace(spark, str(tmp_path), output)
    numbers_df = first_workspace.read("numbers")
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/numbers.parquet")
    assert first_workspace.publish("copy", numbers_df).count() == 1
    second_workspace = Workspace(spark, str(tmp_path), output)
    assert (
        second_workspace.publish("copy", second_workspace.read("numbers")).count() == 2
    )


def test_file_overwritten_with_same_size_is_reprocessed(spark, tmp_path, given, output):
    input_dir = given(doc_writes=[])
    table_dir = tmp_path / "stored_docs.parquet"
    table_dir.mkdir()
    for mtime, title in enumerate(("old", "new")):
        write_table(
            table_dir,
            "stored_docs",
            [{"doc_id": "1", "title": title}],
            file_name="part",
        )
        os.utime(table_dir / "part.parquet", (mtime, mtime))
        assert writes.delete_documents(spark, input_dir, output).first().title == title


def test_analyzed_documents_are_reused_for_new_searches(spark, given, output):
    given(stored_docs=[{"doc_id": "1", "body": "oak"}, {"doc_id": "2", "body": "lamp"}])
    for word, doc_id in (("oak", "1"), ("lamp", "2")):
        input_dir = given(text_searches=[{"search_id": 1, "search_text": word}])
        assert (
            text_searches.search_analyzed_documents(spark, input_dir, output)
            .first()
            .doc_id
            == doc_id
        )
    assert (
        len(list(VersionedTable(spark, f"{output}/analyzed_docs").newest_first())) == 1
    )


def test_bulk_save_preserves_all_fields_and_output_is_usable_as_input(
    spark, given, output
):
    payload = {
        "id": 7,
        "tags": "lone",
        "stock": "12",
        "published_at": 0,
        "seller": {"city": "x"},
        "box": {"a": [1]},
    }
    lines = [
        {"line_id": 1, "payload": json.dumps(payload)},
        *[{"line_id": 2, "payload": "{}"}] * 2,
        {"line_id": 3},
    ]
    writes.bulk_save_documents(
        spark,
        given(stored_docs=[{"doc_id": "7", "title": "old"}], bulk_docs=lines),
        output,
    )

    (saved,) = read_table(spark, output, "stored_docs").collect()
    assert (saved.title, saved.tags, saved.stock, saved.published_at) == (
        None,
        ["lone"],
        12,
        datetime(1970, 1, 1),
    )
    assert (saved.seller, saved.extra) == ((None, "x", None), '{"box":{"a":[1]}}')
    assert sorted(
        read_table(spark, output, "skipped").select("line_id", "fault").collect()
    ) == [
        (2, "no_id"),
        (3, "bad_json"),
    ]
    assert lookups.term_keyword_search(spark, output, [("tags", "lone")]).count() == 1


def test_updates_merge_undeclared_fields_at_any_depth(spark, given, output):
    original = {
        "doc_id": "1",
        "published_at": datetime(2024, 1, 1, 0, 0, 0, 5),
        "extra": '{"a": {"b": {"c": 1, "d": 2}}, "e": {"f": 1}}',
    }
    changes = [
        {"a": {"b": {"c": 3}}},
        {"e": None},
        {"e": {"g": [1]}},
        {"a": {"b": {"h": {}}}, "seller": {}},
    ]
    write_rows = [
        {
            "write_id": i,
            "doc_id": "1",
            "op": "update",
            "payload": json.dumps({"doc": doc}),
        }
        for i, doc in enumerate(changes)
    ]
    write_rows += [
        write_rows[0] | {"write_id": 8, "doc_id": "2"},
        write_rows[0] | {"write_id": 9, "payload": "{}"},
    ]
    writes.replay_write_log(
        spark, given(stored_docs=[original], doc_writes=write_rows[::-1]), output
    )

    (updated,) = read_table(spark, output, "stored_docs").collect()
    assert json.loads(updated.extra) == {
        "a": {"b": {"c": 3, "d": 2, "h": {}}},
        "e": {"g": [1]},
    }
    assert (updated.published_at, updated.seller) == (
        original["published_at"],
        (None, None, None),
    )
    assert sorted(
        read_table(spark, output, "failed").select("write_id", "fault").collect()
    ) == [
        (8, "missing"),
        (9, "no_doc"),
    ]


def test_generated_ids_are_deterministic(spark, given):
    input_dir = given(
        stored_docs=[],
        doc_writes=[{"write_id": i, "op": "save", "payload": "{}"} for i in (1, 1, 2)],
    )
    first, second = (
        sorted(writes.save_documents(spark, input_dir).collect()) for _ in range(2)
    )
    assert first == second and len(first) == 2


def test_rejected_mapping_does_not_block_later_mappings(spark, given, output):
    field_specs = [
        {"a": "text"},
        {"a": "long", "b": "text"},
        {"b": "long", "c": "text"},
        {"c": "long", "d": "text"},
        {"d": "long"},
    ]
    mappings = [
        json.dumps(
            {
                "properties": {
                    name: {"type": field_type} for name, field_type in spec.items()
                }
            }
        )
        for spec in field_specs
    ]
    commands = [
        {"command_id": i, "op": "put_mapping" if i else "create", "mappings": mapping}
        for i, mapping in enumerate(mappings)
    ]
    fields_df = schemas.put_mappings(spark, given(index_commands=commands), output)
    assert sorted(row[2:] for row in fields_df.collect()) == [
        ("a", "text", 0, 1),
        ("b", "long", 2, 0),
        ("c", "text", 2, 1),
        ("d", "long", 4, 0),
    ]
    rejected_df = read_table(spark, output, "refused").select("command_id", "fault")
    assert sorted(rejected_df.collect()) == [
        (1, "type_conflict: a"),
        (3, "type_conflict: c"),
    ]


def test_spark_job_count_does_not_grow_with_conflict_chain_length(spark, given):
    def count_spark_jobs(chain_length):
        field_specs = [
            {f"f{i}": {"type": "long"}, f"f{i + 1}": {"type": "text"}}
            for i in range(chain_length)
        ]
        commands = [
            {
                "command_id": i,
                "op": "put_mapping" if i else "create",
                "mappings": json.dumps({"properties": spec}),
            }
            for i, spec in enumerate(field_specs)
        ]
        with counted_jobs(spark) as get_job_count:
            assert (
                schemas.put_mappings(spark, given(index_commands=commands)).count()
                == chain_length
            )
        return get_job_count()

    assert count_spark_jobs(40) <= count_spark_jobs(2) + 3


@pytest.mark.parametrize(
    "mappings",
    ["{", "{}", '{"type": "text"}', '{"properties": {"a": {"type": "money"}}}'],
)
def test_malformed_schema_is_rejected_before_any_write(
    spark, tmp_path, output, mappings
):
    with pytest.raises(MappingError):
        schemas.create_index_and_load(spark, str(tmp_path), output, mappings)
    assert not list(tmp_path.iterdir())


def test_declared_schema_supports_nested_fields(spark, given, output):
    payloads = [
        '{"id": 1, "box": {"width": 3}, "note": "x"}',
        '{"id": 1, "box": {"width": 300}}',
        '{"id": 1, "box": 3}',
    ]
    mappings = '{"properties": {"box": {"properties": {"width": {"type": "byte"}}}}}'
    input_dir = given(
        bulk_docs=[
            {"line_id": i, "payload": payload} for i, payload in enumerate(payloads)
        ]
    )
    schemas.create_index_and_load(spark, input_dir, output, mappings)
    assert read_table(spark, output, "documents").select(
        "box.width", "extra"
    ).collect() == [(3, '{"note":"x"}')]
    assert sorted(
        read_table(spark, output, "quarantine").select("line_id", "outcome").collect()
    ) == [
        (1, "bad_box"),
        (2, "bad_box"),
    ]


def test_schema_evolution_adds_fields_but_rejects_type_changes(spark, tmp_path):
    existing_schema = StructType.fromDDL("a string, box struct<width: int>")
    incoming_schema = parse_declared_schema(
        '{"properties": {"box": {"properties": {"unit": {"type": "keyword"}}}, "n": {"type": "long"}}}'
    )
    box_type = (
        StructType().add("width", "integer").add("unit", "string", metadata=KEYWORD)
    )
    assert extend_schema(existing_schema, incoming_schema) == StructType().add(
        "a", "string"
    ).add("box", box_type).add("n", "long")
    with pytest.raises(MappingError, match="stock"):
        schemas.reindex_with_new_mapping(spark, str(tmp_path), suffix="")


def test_collection_filter_prunes_partitions(spark, awkward):
    plan = get_initial_plan(
        lookups.scan_collections(spark, awkward.folder, index_names=["shop"])
    )
    assert re.search(r"PartitionFilters: \[[^\]]*StartsWith\([0-9a-f]{32}, shelf", plan)
    unfiltered_df = lookups.scan_collections(
        spark, awkward.folder, index_names=[], index_types=[]
    )
    assert unfiltered_df.count() == len(awkward.store())


def test_every_call_gets_a_response_even_without_hits(spark, given, output):
    calls = [
        (1, "lamp", {"page_num": 9, "page_size": 1}),
        (1, "nothing", None),
        (1, "LAMP", None),
        (4, None, None),
    ]
    searches = [
        dict(zip(("search_id", "call_id", "search_text", "paging"), (i, *call)))
        for i, call in enumerate(calls, 1)
    ]
    text_searches.composite_search(
        spark,
        given(stored_docs=[{"doc_id": "1", "title": "lamp"}], text_searches=searches),
        output,
    )
    page = {"page_num": 9, "page_size": 1, "total_num": 1, "total_page": 1}
    responses_by_call = {
        call_id: json.loads(text)
        for call_id, _, text in read_table(spark, output, "responses").collect()
    }
    assert responses_by_call == {
        1: {"page": page, "data": [], "data_att": [{"title": "lamp"}]},
        4: {"data": []},
    }


def test_responses_contain_highlighted_documents(spark, given, output):
    clause = {"field_name": "seller.name", "field_value": "Oak", "query_type": "term"}
    request = {
        "index_names": [],
        "index_types": [],
        "highlight": {"enabled": True, "field_name": "seller.name"},
    }
    request_rows = [
        request | {"request_id": 1, "must": [clause]},
        request | {"request_id": 2},
    ]
    docs = [{"doc_id": "1", "price": 2.0, "seller": {"name": "Oak & Co"}}]
    requests.serve_search_requests(
        spark, given(stored_docs=docs, search_requests=request_rows), output
    )
    assert read_table(spark, output, "responses").collect() == [
        (1, 0, '{"data":[{"price":2,"seller":{"name":"<b>Oak</b> & Co"}}]}')
    ]
    assert read_table(spark, output, "rejected").collect() == [(2, None, "no_fields")]


def test_large_response_is_split_into_parts(spark, monkeypatch):
    monkeypatch.setattr(responses, "HITS_PER_PART", 3)
    sections_df = spark.sql(
        """SELECT 7 AS call_id, *, if(request_id = 1, named_struct('page_num', 2, 'page_size', 5), NULL) AS paging
           FROM VALUES (1, 'data', 9L, 5L, 5L), (2, 'data_att', 3L, 0L, 10L)
           AS (request_id, section, total, skip, size)"""
    )
    hits_df = sections_df.selectExpr(
        "request_id", "explode(sequence(skip + 1, total)) AS hit_no"
    )
    parts_df = responses.build_response_parts(
        sections_df,
        hits_df.withColumn("source", expr("string(hit_no)")),
        "call_id",
        "request_id",
    )
    part_numbers, fragments = zip(
        *sorted(parts_df.select("part_no", "response").collect())
    )
    page = {"page_num": 2, "page_size": 5, "total_num": 9, "total_page": 2}
    assert part_numbers == (0, 1, 2, 3) and json.loads("".join(fragments)) == {
        "page": page,
        "data": [6, 7, 8, 9],
        "data_att": [1, 2, 3],
    }


def test_nested_records_are_saved_with_requested_schema_and_id(spark, awkward, output):
    record_schema = "o_orderkey bigint, lines array<struct<l_quantity: double>>"
    request = {"must": [{"field": "lines.l_quantity", "value": 45}]}
    hits_df = writes.save_nested_records(
        spark, awkward.folder, output, record_schema, "o_orderkey", request
    )
    expected = {
        str(line["l_orderkey"])
        for line in awkward.rows("lineitem")
        if line["l_quantity"] == 45
    }
    assert sorted(row.doc_id for row in hits_df.collect()) == sorted(expected)
    assert read_table(spark, output, "order_docs").dtypes[3:] == [
        ("o_orderkey", "bigint"),
        ("lines", "array<struct<l_quantity:double>>"),
    ]


def test_holdout_grades_do_not_leak_into_learned_scores(spark, awkward, given):
    holdout_ids = {
        search["search_id"]
        for search in awkward.rows("text_searches")
        if search["sent_at"] >= datetime(2025, 3, 22)
    }
    regraded = [
        row | {"grade": row["grade"] and 3} if row["search_id"] in holdout_ids else row
        for row in awkward.rows("judgments")
    ]
    regraded_dir = given(
        judgments=regraded,
        **{name: awkward.rows(name) for name in ("stored_docs", "text_searches")},
    )
    before, after = (
        sorted(quality.learn_to_rank(spark, input_dir).drop("gain").collect())
        for input_dir in (awkward.folder, regraded_dir)
    )
    assert before == after and len({row.score for row in before}) > 1


def test_cli_runs_search_request(spark, given, output, capsys):
    input_dir = given(
        stored_docs=[{"doc_id": "1", "title": "lamp"}, {"doc_id": "2", "title": "oak"}]
    )
    args = ["structured_search", "--input", input_dir, "--output", output, "--set"]
    cli.main([*args, 'request={"must": [{"field": "title", "value": "Oak"}]}'])
    assert spark.read.parquet(capsys.readouterr().out.strip()).select(
        "doc_id", "total_num"
    ).collect() == [("2", 1)]
    with pytest.raises(SystemExit):
        cli.main([*args, "request={}"])
    assert "at least one clause" in capsys.readouterr().err
