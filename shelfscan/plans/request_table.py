"""``SearchRequest`` semantics implemented as column expressions for request log tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    exists,
    forall,
    get,
    instr,
    least,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from shelfscan.functions.columns import any_of, case_when, evaluate_once, or_empty
from shelfscan.functions.json_tree import is_object
from shelfscan.functions.paging import DEFAULT_HIT_LIMIT, page_slice
from shelfscan.functions.text import WORD_CHARACTERS, tokens
from shelfscan.plans.conditions import (
    clause,
    build_conditions,
    leaf_columns,
    field_mismatch_error,
    with_implicit_match_all,
    word_conditions,
)
from shelfscan.plans.languages import Dialect
from shelfscan.plans.request import CLAUSE_LISTS, QUERY_TYPES, SCORE_FIELD
from shelfscan.schema import Mapping

RESOLVED_CLAUSE_SCHEMA = "struct<occur: string, clause_no: int, field_name: string, query_type: string, value: string>"
SORT_ENTRY_SCHEMA = "struct<field: string, descending: boolean>"


def resolved_clause(
    occur: str,
    clause_no: Column | int,
    field: Column | None,
    query_type: Column | str,
    value: Column | None,
) -> Column:
    """Build one struct of the ``resolved`` array added by ``with_resolved_clauses``."""
    return struct(*map(lit, (occur, clause_no, field, query_type, value))).cast(
        RESOLVED_CLAUSE_SCHEMA
    )


def concat_clause_lists() -> Column:
    """Concatenate the ``must``, ``should`` and ``must_not`` arrays."""
    return concat(*map(or_empty, CLAUSE_LISTS))


def has_match_all() -> Column:
    """Check whether any clause list contains match_all, which overrides all other clauses."""
    return coalesce(
        array_contains(concat_clause_lists().query_type, "match_all"), lit(False)
    )


def with_resolved_clauses(requests: DataFrame) -> DataFrame:
    """Add ``resolved``: the effective clauses after value inheritance, lowercasing and the match_all override.

    A null value is forward-filled from earlier clauses in the same list, falling back to ``search_value``.
    """

    def resolve_clause_list(occur: str) -> Column:
        def resolve_clause(entry: Column, index: Column) -> Column:
            candidates = array_compact(F.slice(col(occur).field_value, 1, index + 1))
            value = coalesce(try_element_at(candidates, lit(-1)), "search_value")
            value = when(entry.query_type == "regexp", value).otherwise(
                lower(coalesce(value, lit("")))
            )
            return resolved_clause(
                occur, index + 1, entry.field_name, entry.query_type, value
            )

        return transform(or_empty(occur), resolve_clause)

    match_all = array(resolved_clause("must", 1, None, "match_all", None))
    resolved = when(has_match_all(), match_all).otherwise(
        concat(*map(resolve_clause_list, CLAUSE_LISTS))
    )
    return requests.withColumn("resolved", evaluate_once(resolved))


def verdict() -> Column:
    """Return ``ok`` or the first validation error. Requires ``resolved``; fields are not checked against a mapping."""
    error_checks = {
        "bad_type": lambda entry: entry.query_type.isNull()
        | ~entry.query_type.isin(*QUERY_TYPES),
        "no_field_name": lambda entry: entry.field_name.isNull()
        & (entry.query_type != "match_all"),
        "bad_multi_match": lambda entry: (entry.query_type == "multi_match")
        & (instr(entry.field_name, ",") <= 1),
        "bad_range": lambda entry: (entry.query_type == "range")
        & ~entry.value.rlike(r"\A[^#]+#[^#]"),
        "null_regexp": lambda entry: (entry.query_type == "regexp")
        & entry.value.isNull(),
    }
    cases = [
        (
            col("raw_query").isNotNull(),
            when(is_object("raw_query"), "ok").otherwise("bad_json"),
        ),
        (size("resolved") == 0, "no_fields"),
        *(
            (exists("resolved", is_invalid), error_code)
            for error_code, is_invalid in error_checks.items()
        ),
    ]
    return case_when(cases).otherwise("ok")


def select_flat_requests(
    requests: DataFrame, dialect: Dialect, mapping: Mapping
) -> DataFrame:
    """Select requests whose clauses ``dialect`` fully supports, adding the batch columns ``clauses`` and ``fault``."""

    def is_supported(entry: Column) -> Column:
        supported = any_of(
            (entry.query_type == kind)
            & (entry.field_name.isin(*names) if names else lit(True))
            for kind, names in dialect.items()
        )
        return coalesce(supported, lit(False))

    def to_clause(entry: Column) -> Column:
        leaf = leaf_columns(entry.query_type, entry.field_name, entry.value)
        return clause(
            build_conditions(leaf, list(dialect), dialect_mapping), entry.occur
        )

    dialect_mapping = mapping.only(
        *(name for names in dialect.values() for name in names)
    )
    structured_df = with_resolved_clauses(requests.filter(col("raw_query").isNull()))
    supported_df = structured_df.filter(
        (size("resolved") > 0) & forall("resolved", is_supported)
    )
    clauses_df = supported_df.withColumn(
        "clauses", with_implicit_match_all(transform("resolved", to_clause))
    )
    return clauses_df.withColumn("fault", field_mismatch_error("clauses"))


def get_sort_entries() -> Column:
    """Convert ``sort_by`` to the batch ``sort`` format, dropping duplicates and entries without a field."""
    valid_entries = F.filter(
        or_empty("sort_by"), lambda entry: entry.field_name.isNotNull()
    )
    entries = transform(
        valid_entries,
        lambda entry: struct(entry.field_name, entry.direction.eqNullSafe("desc")),
    )
    return array_distinct(entries.cast(f"array<{SORT_ENTRY_SCHEMA}>"))


def with_collection_scope(requests: DataFrame) -> DataFrame:
    """Scope each request to its ``index_name`` and ``index_type``; a null type matches all types."""
    return requests.withColumns(
        {
            "index_names": array("index_name"),
            "index_types": array_compact(array("index_type")),
        }
    )


def with_page_and_sort(
    requests: DataFrame, sortable_fields: Sequence[str]
) -> DataFrame:
    """Override each query's ``skip``, ``size`` and ``sort`` with the request's ``paging`` and ``sort_by``, if set."""
    sort = when(size(get_sort_entries()) > 0, get_sort_entries()).otherwise(col("sort"))
    page = page_slice(col("paging"), col("paging.enabled"), col("skip"), col("size"))
    return with_validated_page_and_sort(
        requests.withColumns({"sort": sort} | page), sortable_fields
    )


def with_validated_page_and_sort(
    requests: DataFrame, sortable_fields: Sequence[str]
) -> DataFrame:
    """Validate each query's ``skip``, ``size`` and ``sort``, and apply defaults for missing values.

    Sorting by a field not in ``sortable_fields`` sets ``fault``. If the score is sortable, it is the default sort key.
    """
    score_sort = struct(lit(SCORE_FIELD), lit(True)).cast(SORT_ENTRY_SCHEMA)
    default_sort = array(score_sort) if SCORE_FIELD in sortable_fields else array()
    invalid_field = get(
        F.filter("sort.field", lambda name: ~name.isin(*sortable_fields)), 0
    )
    paging_error = when(least("skip", "size") < 0, "from and size must be counts")
    return requests.withColumns(
        {
            "sort": when(size("sort") > 0, array_distinct("sort")).otherwise(
                default_sort
            ),
            "skip": zeroifnull("skip"),
            "size": coalesce("size", lit(DEFAULT_HIT_LIMIT)),
            "fault": coalesce(
                "fault",
                concat(lit("cannot sort by '"), invalid_field, lit("'")),
                paging_error,
            ),
        }
    )


def prepare_text_searches(searches: DataFrame, *text_fields: str) -> DataFrame:
    """Scope each search to its collection and add one clause per field, matching any term in ``search_text``."""
    terms = sort_array(tokens("search_text"))
    clauses = array(*[clause(word_conditions(field, terms)) for field in text_fields])
    return searches.withColumns(
        {"index_names": array("index_name"), "clauses": clauses}
    )


def prepare_saved_searches(
    saved_searches: DataFrame, text_fields: Sequence[str]
) -> DataFrame:
    """Build a clause on ``field_name`` for each term of a saved search; set ``fault`` if it has no terms."""
    field = col("field_name")

    def build_clause_list(occur: str) -> Column:
        def to_clause(term: Column) -> Column:
            searchable_terms = array_compact(
                array(when(field.isin(*text_fields), lower(term)))
            )
            return clause(word_conditions(field, searchable_terms), occur)

        return transform(or_empty(occur), to_clause)

    clauses = with_implicit_match_all(concat(*map(build_clause_list, CLAUSE_LISTS)))
    return saved_searches.withColumns(
        {
            "clauses": clauses,
            "fault": when(size(concat_clause_lists()) == 0, "no words"),
        }
    )


def parse_simple_query_strings(
    queries: DataFrame, text_fields: Sequence[str], mapping: Mapping
) -> DataFrame:
    """Parse query strings of terms, wildcards and phrases, each with an optional +/- operator and field prefix.

    This syntax has no nesting, so a regular expression can parse it. Any other syntax sets ``fault``.
    """
    field_pattern = "|".join(rf"\Q{name}\E" for name in text_fields)
    phrase_pattern = f'"[^"{WORD_CHARACTERS}]*+[{WORD_CHARACTERS}][^"]*+"'
    clause_pattern = (
        f"([+-]?)(?:({field_pattern}):)?([*?{WORD_CHARACTERS}]++|{phrase_pattern})"
    )

    def to_clause(clause_text: Column) -> Column:
        sign, field, value = (
            regexp_extract(clause_text, clause_pattern, group) for group in (1, 2, 3)
        )
        kind = (
            when(value.startswith('"'), "match_phrase")
            .when(value.rlike("[*?]"), "wildcard")
            .otherwise("term")
        )
        leaf = leaf_columns(
            kind, when(field != "", field).otherwise(col("field_name")), value
        )
        occur = (
            when(sign == "+", "must").when(sign == "-", "must_not").otherwise("should")
        )
        return clause(
            build_conditions(
                leaf, ("term", "wildcard", "match_phrase"), mapping.only(*text_fields)
            ),
            occur,
        )

    query_text = lower(coalesce("field_value", lit("")))
    clauses = transform(
        regexp_extract_all(query_text, lit(clause_pattern), 0), to_clause
    )
    error_cases = [
        (
            ~coalesce(col("field_name").isin(*text_fields), lit(False)),
            "unsupported default field",
        ),
        (
            ~query_text.rlike(rf"\A *+(?:{clause_pattern}(?: ++|\z))*+\z"),
            "unsupported syntax",
        ),
    ]
    clauses_or_empty = when(
        trim(query_text) != "", with_implicit_match_all(clauses)
    ).otherwise(array())
    return queries.withColumns(
        {"clauses": clauses_or_empty, "fault": case_when(error_cases)}
    )
