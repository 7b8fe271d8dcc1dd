"""Run a single search request against any DataFrame. See ``batch`` for tables of requests."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode_outer,
    expr,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelfscan.errors import RequestError
from shelfscan.functions import fields, json_write
from shelfscan.functions.columns import any_of
from shelfscan.functions.highlight import render_highlights
from shelfscan.functions.json_tree import filter_source_fields
from shelfscan.functions.paging import (
    SHALLOW_PAGING_LIMIT,
    collect_in_hit_order,
    page_count,
)
from shelfscan.functions.relevance import quantize_score, meets_min_score
from shelfscan.operators.mappings import conform_to_schema, union_widened
from shelfscan.operators.sequences import number_rows
from shelfscan.plans import predicates
from shelfscan.plans.request import SCORE_FIELD, Page, SearchRequest
from shelfscan.plans.scoring import with_score
from shelfscan.schema import DOCUMENT_MAPPING, EXTRA, Kind, Mapping, get_content_schema
from shelfscan.sources.collections import in_scope, filter_to_scope
from shelfscan.sources.scratch import materialize

# Returns all hits for a request, including their scores when called with True.
Finder = Callable[[bool], DataFrame]


@dataclass(frozen=True)
class SearchResult:
    """A page of ``hits`` numbered by ``hit_no``, and a single-row ``total`` with ``total_num``. Both are lazy.

    Hits keep all their columns; ``shown`` holds the request's include/exclude field patterns for the JSON response.
    """

    hits: DataFrame
    total: DataFrame
    page: Page | None
    shown: tuple[list[str], list[str]] | None = None

    def computed(self) -> SearchResult:
        """Return a materialized copy that can be read repeatedly without recomputation."""
        return replace(self, hits=materialize(self.hits), total=materialize(self.total))

    def with_totals(self) -> DataFrame:
        """Return the hits with ``total_num`` and, for paginated requests, ``total_page``."""
        hits_with_total = self.hits.withColumn("total_num", self.total.scalar())
        page_size = lit(self.page.size if self.page else None).cast("bigint")
        return hits_with_total.withColumn(
            "total_page", page_count(col("total_num"), page_size)
        )


def matches(
    request: SearchRequest, mapping: Mapping = DOCUMENT_MAPPING, deletes: bool = False
) -> Column:
    """Build a predicate for the rows that match the request, regardless of score."""
    query = request.resolve(mapping, deletes).query
    predicate = in_scope(
        request.index_names, request.index_types
    ) & predicates.build_predicate(query, mapping)
    return predicate if request.where is None else expr(request.where) & predicate


def find(
    documents: DataFrame,
    request: SearchRequest,
    mapping: Mapping = DOCUMENT_MAPPING,
    scored: bool = False,
) -> DataFrame:
    """Return all hits, unordered. Scores use statistics from all document types in the searched collections."""
    corpus = filter_to_scope(documents, request.index_names)
    resolved = request.resolve(mapping)
    hits = corpus.filter(matches(request, mapping))
    if resolved.min_score is None:
        return with_score(hits, corpus, resolved.query, mapping) if scored else hits
    hits = with_score(hits, corpus, resolved.query, mapping).filter(
        meets_min_score("score", lit(resolved.min_score))
    )
    return hits if scored else hits.drop("score")


def find_matches_per_request(
    documents: DataFrame,
    requests: Sequence[SearchRequest],
    mapping: Mapping = DOCUMENT_MAPPING,
) -> DataFrame:
    """Return the keys of the documents matching each request, in a single scan. ``search_no`` is 1-based."""
    conditions = [matches(request, mapping) for request in requests]
    search_numbers = [
        when(condition, search_no) for search_no, condition in enumerate(conditions, 1)
    ]
    matched_df = documents.filter(any_of(conditions)).select(
        array(*search_numbers).alias("search_no"), *mapping.key
    )
    return matched_df.withColumn("search_no", explode_outer("search_no")).dropna(
        subset="search_no"
    )


def search(
    documents: DataFrame, request: SearchRequest, mapping: Mapping = DOCUMENT_MAPPING
) -> SearchResult:
    """Return the requested page of hits (the first 10 by default) and the total hit count."""
    return _paginate(partial(find, documents, request, mapping), request, mapping)


def search_tables(tables: Sequence[DataFrame], request: SearchRequest) -> SearchResult:
    """Search tables with different schemas, matching and scoring each with its own schema and statistics.

    Fields with conflicting types are widened in the hits, and are sortable only if numeric in every table.
    """
    mappings = [Mapping.from_schema(table.schema) for table in tables]

    def find_hits(scored: bool) -> DataFrame:
        hits = [
            find(table, request, mapping.among(mappings), scored)
            for table, mapping in zip(tables, mappings)
        ]
        return union_widened(hits)

    return _paginate(
        find_hits, request, Mapping.from_schema(union_widened(tables).schema)
    )


def _paginate(
    find_hits: Finder, request: SearchRequest, mapping: Mapping
) -> SearchResult:
    hits, order = _hits_and_order(find_hits, request, mapping)
    resolved = request.resolve(mapping)
    offset, page_size = resolved.skip, resolved.size
    if offset + page_size <= SHALLOW_PAGING_LIMIT:
        # The unpartitioned window runs after the limit, so it only processes one page of rows.
        hit_no = row_number().over(Window.orderBy(*order)).cast("bigint") + offset
        page_df = (
            hits.orderBy(*order)
            .offset(offset)
            .limit(page_size)
            .withColumn("hit_no", hit_no)
        )
    else:
        page_df = number_rows(hits, order, "hit_no").filter(
            col("hit_no").between(offset + 1, offset + page_size)
        )
    total_df = find_hits(False).agg(count("*").alias("total_num"))
    return SearchResult(page_df, total_df, request.page, resolved.shown)


def search_all_pages(
    documents: DataFrame, request: SearchRequest, mapping: Mapping = DOCUMENT_MAPPING
) -> DataFrame:
    """Return all hits with ``hit_no``, ``page_num`` and ``total_page``, numbered using a distributed sort."""
    find_hits = partial(find, documents, request, mapping)
    numbered_df = number_rows(*_hits_and_order(find_hits, request, mapping), "hit_no")
    total_hits = find_hits(False).agg(count("*")).scalar()
    page_size = lit((request.page or Page()).size)
    return numbered_df.withColumns(
        {
            "page_num": page_count(col("hit_no"), page_size),
            "total_page": page_count(total_hits, page_size),
        }
    )


def search_list(
    documents: DataFrame,
    request: SearchRequest,
    record_schema: StructType | str,
    mapping: Mapping = DOCUMENT_MAPPING,
    sources: dict[str, Column] | None = None,
) -> DataFrame:
    """Return the page of hits as typed records, highlighting matched terms if requested.

    Each field in ``record_schema`` is read from the column of the same name, or from ``sources``.
    Values that cannot be cast become null.
    """
    hits = search(documents, request, mapping).hits
    if highlight := request.highlight:
        highlighted_text = render_highlights(
            get_highlight_segments(request, mapping),
            lit(highlight.pre_tag),
            lit(highlight.post_tag),
        )
        hits = fields.with_field_value(
            hits, mapping.fields[highlight.field], highlighted_text
        )
    return hits.select("hit_no", *conform_to_schema(hits, record_schema, sources))


def search_map(
    documents: DataFrame,
    request: SearchRequest,
    record_schema: StructType | str,
    mapping: Mapping = DOCUMENT_MAPPING,
) -> DataFrame:
    """Return one row with ``result`` (the page as an array of typed records) and ``total``, without highlighting."""
    result = search(documents, request, mapping)
    records_df = result.hits.agg(
        collect_in_hit_order(
            struct(*conform_to_schema(result.hits, record_schema))
        ).alias("result")
    )
    return records_df.withColumn("total", result.total.scalar())


def respond(results: Sequence[SearchResult]) -> DataFrame:
    """Return one row with the JSON ``response`` for a single or composite call.

    The first result populates ``data`` and, if paginated, ``page``. If there are more, the last populates ``data_att``.
    For pages too large for one row, use the hits directly or ``responses.build_response_parts``.
    """
    if not results:
        raise RequestError("a call needs at least one request")
    primary, *others = results
    sections = {"data": primary} | {"data_att": result for result in others}
    entries = [
        json_write.json_entry(name, _hits_to_json_array(result))
        for name, result in sections.items()
    ]
    if primary.page:
        entries.insert(
            0,
            json_write.page_entry(
                lit(primary.page.number), lit(primary.page.size), col("total_num")
            ),
        )
    return primary.total.select(
        json_write.build_json_object(*entries).alias("response")
    )


def _hits_to_json_array(result: SearchResult) -> Column:
    hits = result.hits
    content_schema = get_content_schema(hits.drop("hit_no", "score").schema)
    source = json_write.document_json(
        content_schema, EXTRA if EXTRA in hits.columns else None
    )
    if result.shown:
        patterns = struct(*map(lit, result.shown)).cast(
            "struct<includes: array<string>, excludes: array<string>>"
        )
        source = filter_source_fields(patterns, source).source
    return json_write.build_json_array(
        hits.select("hit_no", source.alias("source"))
        .agg(collect_in_hit_order(col("source")))
        .scalar()
    )


def get_highlight_segments(
    request: SearchRequest, mapping: Mapping = DOCUMENT_MAPPING
) -> Column:
    """Split the request's highlight field into word segments and flag those that match the query."""
    field = mapping.fields.get(request.highlight.field)
    if field is None or field.kind is not Kind.TEXT or field.multi_valued:
        raise RequestError(
            f"only single-valued text fields can be highlighted, not {request.highlight.field}"
        )
    return predicates.mark_matching_segments(request.resolve(mapping).query, field)


def _hits_and_order(
    find_hits: Finder, request: SearchRequest, mapping: Mapping
) -> tuple[DataFrame, list[Column]]:
    """Return the hits and their sort order (nulls last). Scoring costs a scan, so it is requested only to sort by score."""
    sort_fields = request.resolve(mapping).sort
    order = []
    for name, descending in sort_fields:
        if name != SCORE_FIELD and name not in mapping.sortable:
            raise RequestError(f"cannot sort by {name}")
        sort_key = (
            quantize_score("score")
            if name == SCORE_FIELD
            else fields.sort_value(mapping.fields[name], descending)
        )
        order.append(
            sort_key.desc_nulls_last() if descending else sort_key.asc_nulls_last()
        )
    return find_hits(SCORE_FIELD in dict(sort_fields)), [*order, *map(col, mapping.key)]
