"""Single-request search jobs: ranking, sorting, pagination, highlighting and export."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shelfscan.functions.columns import count_true, evaluate_once
from shelfscan.functions.fields import sort_value
from shelfscan.functions.highlight import (
    POST_TAG,
    PRE_TAG,
    count_highlights,
    render_highlights,
)
from shelfscan.functions.text import phrase_count, tokenize, tokens
from shelfscan.operators.search import (
    find,
    get_highlight_segments,
    matches,
    respond,
    search,
    search_all_pages,
    search_list,
)
from shelfscan.plans.request import Clause, Highlight, Order, Page, SearchRequest
from shelfscan.schema import DOCUMENT_KEY, DOCUMENT_MAPPING, Kind, Mapping
from shelfscan.sources.workspace import Workspace

SHOP_REQUEST = SearchRequest(
    index_types=("product", "review"),
    must=(Clause("body", "copper kettle", "match"), Clause("price", "5#400", "range")),
    should=(Clause("title", "lan", "prefix"),),
    must_not=(Clause("status", "archived"),),
    page=Page(2, 20),
)


def structured_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request: SearchRequest | dict = SHOP_REQUEST,
) -> DataFrame:
    """Run one request end to end, publishing its ``page`` of full documents and the JSON ``response``."""
    request = SearchRequest.from_dict(request) if isinstance(request, dict) else request
    workspace = Workspace(spark, data_dir, output_dir, run=request)
    result = search(workspace.read("stored_docs"), request).computed()
    workspace.publish("response", respond([result]))
    page_df = workspace.publish("page", result.with_totals())
    score = col("score") if "score" in page_df.columns else lit(None).cast("double")
    return page_df.select(
        "hit_no",
        *DOCUMENT_KEY,
        "title",
        score.alias("score"),
        "total_num",
        "total_page",
    )


def _run_ranked_search(
    spark: SparkSession, data_dir: str, wanted: Clause, count: int
) -> DataFrame:
    request = SearchRequest(must=[wanted], page=Page(1, count))
    return search(Workspace(spark, data_dir).read("stored_docs"), request).hits.select(
        "hit_no", *DOCUMENT_KEY, "score"
    )


def match_ranked(
    spark: SparkSession,
    data_dir: str,
    text: str = "Copper kettle, the KETTLE",
    count: int = 200,
) -> DataFrame:
    """Rank documents by the BM25 score of their body; repeated query terms count once per occurrence."""
    return _run_ranked_search(spark, data_dir, Clause("body", text, "match"), count)


def best_field_ranked(
    spark: SparkSession,
    data_dir: str,
    text: str = "oak lantern supply",
    fields: str = "title,body,seller.name",
    count: int = 200,
) -> DataFrame:
    """Search a comma-separated list of fields and rank each document by its highest-scoring field."""
    return _run_ranked_search(
        spark, data_dir, Clause(fields, text, "multi_match"), count
    )


def query_string_ranked(
    spark: SparkSession,
    data_dir: str,
    search_string: str = '+Kettle "cast iron" lan* AND -title:br?ken',
    default_field: str = "body",
    count: int = 200,
) -> DataFrame:
    """Rank documents by relevance to a query string; malformed syntax is rejected."""
    return _run_ranked_search(
        spark, data_dir, Clause(default_field, search_string, "query_string"), count
    )


def phrase_ranked(
    spark: SparkSession,
    data_dir: str,
    phrases: Sequence[str] = ("Free shipping", "very very"),
) -> DataFrame:
    """For each phrase, return the score and phrase frequency of every document whose body contains it."""
    documents_df = Workspace(spark, data_dir).read("stored_docs")

    def find_phrase_hits(search_no: int, phrase: str) -> DataFrame:
        hits_df = find(
            documents_df,
            SearchRequest(must=[Clause("body", phrase, "match_phrase")]),
            scored=True,
        )
        tf = phrase_count(tokens("body"), tokenize(phrase))
        return hits_df.select(
            lit(search_no).alias("search_no"), *DOCUMENT_KEY, tf.alias("tf"), "score"
        )

    return reduce(
        lambda left, right: left.union(right),
        (find_phrase_hits(*indexed_phrase) for indexed_phrase in enumerate(phrases, 1)),
    )


def should_only_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score text, keyword and constant-score ``should`` clauses, and count the matching clauses per hit."""
    should_clauses = [
        Clause("title", "teapot"),
        Clause("status", "sold"),
        Clause("price", "100#200", "range"),
        Clause("stock", 1),
    ]
    hits_df = find(
        Workspace(spark, data_dir).read("stored_docs"),
        SearchRequest(should=should_clauses),
        scored=True,
    )
    match_count = count_true(
        matches(SearchRequest(must=[clause])) for clause in should_clauses
    )
    return hits_df.select(*DOCUMENT_KEY, "score", match_count.alias("matched"))


def sort_multi_valued_page(
    spark: SparkSession, data_dir: str, page_num: int = 7
) -> DataFrame:
    """Return a page of documents sorted by multi-valued and nested fields, along with their sort values."""
    sort_keys = {
        "top_rating": Order("ratings", "desc"),
        "first_tag": Order("tags"),
        "fee": Order("seller.shipping.fee", "desc"),
    }
    request = SearchRequest(
        must=[Clause(query_type="match_all")],
        order=list(sort_keys.values()),
        page=Page(page_num),
    )
    sort_columns = [
        sort_value(DOCUMENT_MAPPING.fields[key.field], key.direction == "desc").alias(
            name
        )
        for name, key in sort_keys.items()
    ]
    return search(Workspace(spark, data_dir).read("stored_docs"), request).hits.select(
        "hit_no", *DOCUMENT_KEY, *sort_columns
    )


def sql_filter_page(
    spark: SparkSession,
    data_dir: str,
    table: str = "orders",
    key: str = "o_orderkey",
    where: str = "o_orderstatus = 'F' and o_totalprice > 100000",
    order: Sequence[tuple[str, str]] = (
        ("o_orderpriority", "asc"),
        ("o_totalprice", "desc"),
    ),
    page_num: int = 3,
    page_size: int | None = None,
) -> DataFrame:
    """Filter any table with a caller-supplied SQL predicate and return a sorted page with totals."""
    table_df = Workspace(spark, data_dir).read(table)
    string_fields = Mapping.from_schema(table_df.schema, key=[key]).names(Kind.TEXT)
    request = SearchRequest(
        where=where,
        order=[Order(*entry) for entry in order],
        page=Page(page_num, page_size),
    )
    page_df = search(
        table_df, request, Mapping.from_schema(table_df.schema, string_fields, [key])
    ).with_totals()
    return page_df.select(
        "hit_no", *dict.fromkeys([key, *dict(order)]), "total_num", "total_page"
    )


def export_all_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Publish all ``pages`` of non-draft documents in descending price order, without gaps or duplicates."""
    request = SearchRequest(
        must_not=[Clause("status", "draft")],
        order=[Order("price", "desc"), Order("published_at")],
        page=Page(size=page_size),
    )
    workspace = Workspace(spark, data_dir, output_dir, run=request)
    pages_df = search_all_pages(
        workspace.read("stored_docs").select(
            *DOCUMENT_KEY, "status", "price", "published_at"
        ),
        request,
    )
    return workspace.publish(
        "pages",
        pages_df.select("hit_no", "page_num", "total_page", *DOCUMENT_KEY, "price"),
    )


def search_list_highlighted(
    spark: SparkSession,
    data_dir: str,
    record: str = "numeric_id bigint, title string, price double, published_on date",
    field: str = "title",
    pre_tag: str = PRE_TAG,
    post_tag: str = POST_TAG,
) -> DataFrame:
    """Return a sorted page of hits as typed records, with matched terms highlighted in one field."""
    request = SearchRequest(
        must=[Clause("title", "copper kettle", "match")],
        should=[Clause("title", "lan", "prefix")],
        must_not=[Clause("title", "broken")],
        order=[Order("price", "desc")],
        page=Page(1, 50),
        highlight=Highlight(field, pre_tag, post_tag),
    )
    doc_id = col("doc_id")
    source_columns = {
        "numeric_id": when(doc_id.rlike(r"\A[0-9]{1,18}\z"), doc_id),
        "published_on": col("published_at"),
    }
    record_ddl = ", ".join([*(f"{name} string" for name in DOCUMENT_KEY), record])
    return search_list(
        Workspace(spark, data_dir).read("stored_docs"),
        request,
        record_ddl,
        sources=source_columns,
    )


def highlight_phrase(
    spark: SparkSession,
    data_dir: str,
    pre_tag: str = '<em class="$1">',
    post_tag: str = "</em>",
) -> DataFrame:
    """Highlight a phrase and an optional term in the full body of every hit."""
    request = SearchRequest(
        must=[Clause("body", "free shipping", "match_phrase")],
        should=[Clause("body", "café")],
        highlight=Highlight("body"),
    )
    hits_df = find(Workspace(spark, data_dir).read_spread("stored_docs"), request)
    segments = col("pieces")
    return hits_df.withColumn(
        "pieces", evaluate_once(get_highlight_segments(request))
    ).select(
        *DOCUMENT_KEY,
        render_highlights(segments, lit(pre_tag), lit(post_tag)).alias("marked"),
        count_highlights(segments).alias("marks"),
    )
