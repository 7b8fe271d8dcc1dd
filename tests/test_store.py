"""End-to-end tests for the DocumentStore public API."""

from __future__ import annotations

import pytest

from shelfscan import Clause, DocumentStore, MappingError, SearchRequest
from shelfscan.errors import RequestError
from shelfscan.plans.request import Order
from tests.support import make_df


@pytest.fixture
def store(spark, tmp_path):
    doc_store = DocumentStore(spark, str(tmp_path))
    doc_store.put_mapping(
        '{"properties": {"maker": {"properties": {"city": {"type": "keyword"}}}}}'
    )
    rows = [
        (1, 2, "Oak table", ("Ann", "new town")),
        (1, 1, "draft", None),
        (2, 1, "oak lamp", None),
        (None, 1, "lost", None),
    ]
    schema = (
        "sku int, revision int, name string, maker struct<name: string, city: string>"
    )
    doc_store.save(
        "shop",
        "product",
        spark.createDataFrame(rows, schema),
        id_column="sku",
        order_column="revision",
    )
    return doc_store


def search_doc_ids(store, field, value):
    return sorted(
        hit.doc_id
        for hit in store.search(
            SearchRequest(must=[Clause(field, value)])
        ).hits.collect()
    )


def test_saved_rows_are_searchable_by_declared_and_inferred_fields(store):
    assert [row.name for row in store.get("shop", "product", [1, 9]).collect()] == [
        "Oak table"
    ]
    assert (
        search_doc_ids(store, "name", "OAK"),
        search_doc_ids(store, "maker.name", "ann"),
    ) == (["1", "2"], ["1"])
    assert (
        search_doc_ids(store, "maker.city", "new town"),
        search_doc_ids(store, "maker.city", "town"),
    ) == (["1"], [])


@pytest.mark.parametrize("kind", ["long", "keyword"])
def test_put_mapping_rejects_type_change_for_existing_field(store, kind):
    with pytest.raises(MappingError):
        store.put_mapping(f'{{"properties": {{"name": {{"type": "{kind}"}}}}}}')


def test_writes_and_deletes_update_store(spark, store):
    patch = '{"doc": {"maker": {"city": "old town"}}}'
    writes = [
        ("1", "update", patch),
        ("9", "update", patch),
        (None, "save", '{"name": "pine"}'),
    ]
    write_log = (
        dict(zip(("write_id", "doc_id", "op", "payload"), (write_id, *write)))
        for write_id, write in enumerate(writes)
    )
    assert store.apply(make_df(spark, "doc_writes", write_log)).select(
        "doc_id", "fault"
    ).collect() == [("9", "missing")]
    assert store.get("shop", "product", [1]).first().maker.asDict() == {
        "city": "old town",
        "name": "Ann",
    }
    assert search_doc_ids(store, "maker.city", "old town") == ["1"]

    store.delete_by_query(
        SearchRequest(raw_query='{"query": {"match": {"name": "lamp"}}}')
    )
    store.delete(store.get("shop", "product", [1]))
    assert [row.name for row in store.documents().collect()] == ["pine"]
    assert store.exists("shop")
    store.drop("shop")
    assert not store.exists("shop")


@pytest.fixture
def wardrobe(spark, tmp_path):
    """Return a store where ``size`` is numeric in one collection and a keyword in the other."""
    doc_store = DocumentStore(spark, str(tmp_path))
    doc_store.save(
        "shoes",
        "item",
        spark.sql("VALUES (1, 9, 30), (2, 42, 10) AS t(id, size, price)"),
    )
    doc_store.put_mapping('{"properties": {"size": {"type": "keyword"}}}', "tops/é")
    doc_store.save(
        "tops/é",
        "item",
        spark.sql("VALUES (3, 'x large', 20.5D), (4, '42', 5D) AS t(id, size, price)"),
    )
    return doc_store


def test_search_uses_per_collection_field_types(wardrobe):
    assert [
        wardrobe.get(index_name, "item", [2, 4]).first()["size"]
        for index_name in ("shoes", "tops/é")
    ] == [42, "42"]
    assert (
        search_doc_ids(wardrobe, "size", 42),
        search_doc_ids(wardrobe, "size", "x large"),
    ) == (["2", "4"], ["3"])
    range_hits_df = wardrobe.search(
        SearchRequest(must=[Clause("size", "5#50", "range")])
    ).with_totals()
    assert range_hits_df.select("doc_id", "total_num").collect() == [("1", 2), ("2", 2)]
    assert (
        wardrobe.search(SearchRequest(must_not=[Clause("size", "x large")]))
        .total.first()
        .total_num
        == 3
    )
    with pytest.raises(RequestError):
        search_doc_ids(wardrobe, "id", "x large")

    match_all_clauses = [Clause(query_type="match_all")]
    sorted_hits_df = wardrobe.search(
        SearchRequest(must=match_all_clauses, order=[Order("price")])
    ).hits
    assert [hit.price for hit in sorted_hits_df.collect()] == [5, 10, 20.5, 30]
    with pytest.raises(RequestError):
        wardrobe.search(SearchRequest(must=match_all_clauses, order=[Order("size")]))


def test_field_types_are_enforced_until_collection_is_dropped(spark, wardrobe):
    string_size_df = spark.sql("SELECT 5 AS id, 'wide' AS size")
    with pytest.raises(MappingError):
        wardrobe.save("shoes", "item", string_size_df)
    wardrobe.drop("shoes")
    wardrobe.save("shoes", "item", string_size_df)
    assert sorted(row["size"] for row in wardrobe.documents().collect()) == [
        "42",
        "wide",
        "x large",
    ]


def test_writes_rewrite_only_affected_collections_without_duplicates(
    spark, wardrobe, tmp_path
):
    writes = [
        ("shoes", "1", "update", '{"doc": {"size": 11}}'),
        ("hats", "7", "save", '{"size": "tall"}'),
    ]
    columns = "write_id", "index_name", "doc_id", "op", "payload"
    write_log = (
        dict(zip(columns, (write_id, *write)), index_type="item")
        for write_id, write in enumerate(writes)
    )
    assert wardrobe.apply(make_df(spark, "doc_writes", write_log)).isEmpty()
    assert len(list(tmp_path.rglob("*-writes-*"))) == 2
    assert (
        search_doc_ids(wardrobe, "size", 11),
        search_doc_ids(wardrobe, "size", "tall"),
    ) == (["1"], ["7"])

    wardrobe.save("hats", "item", spark.sql("SELECT 8 AS id"))
    wardrobe.delete_by_query(
        SearchRequest(must=[Clause("size", 42)], index_names=["shoes"])
    )
    reopened_store = DocumentStore(spark, str(tmp_path))
    assert sorted(row.doc_id for row in reopened_store.documents().collect()) == [
        "1",
        "3",
        "4",
        "7",
        "8",
    ]
