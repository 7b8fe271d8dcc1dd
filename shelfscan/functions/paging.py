"""Pagination helpers that use 64-bit arithmetic to avoid overflow on deep pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    lit,
    signum,
    struct,
    when,
)

DEFAULT_PAGE_SIZE = 20
DEFAULT_HIT_LIMIT = 10

# Maximum number of top hits merged in a single task; deeper pages use a distributed sort.
SHALLOW_PAGING_LIMIT = 10_000


def page_number(paging: Column) -> Column:
    """Return the requested page number, or 1 if it is missing or less than 1."""
    return when(paging.page_num >= 1, paging.page_num).otherwise(1)


def page_size(paging: Column) -> Column:
    """Return the requested page size, or the default if it is missing or less than 1."""
    return when(paging.page_size >= 1, paging.page_size).otherwise(DEFAULT_PAGE_SIZE)


def page_slice(
    paging: Column,
    enabled: Column,
    skip: Column | None = None,
    size: Column | None = None,
) -> dict[str, Column]:
    """Return the page's ``skip`` and ``size`` if paging is enabled, falling back to the arguments, then defaults."""
    limit = page_size(paging).cast("bigint")
    return {
        "skip": coalesce(
            when(enabled, (page_number(paging) - 1) * limit), lit(skip), lit(0)
        ),
        "size": coalesce(when(enabled, limit), lit(size), lit(DEFAULT_HIT_LIMIT)),
    }


def page_count(total_hits: Column, size: Column) -> Column:
    """Return the number of pages needed for ``total_hits`` results."""
    return call_function("div", total_hits + size - 1, size)


def collect_in_hit_order(value: Column) -> Column:
    """Aggregate the rows of one page into an array of values ordered by ``hit_no``."""
    hits = collect_list(
        when(col("hit_no").isNotNull(), struct("hit_no", value.alias("value")))
    )
    return array_sort(
        hits, lambda left, right: signum(left.hit_no - right.hit_no).cast("int")
    ).value
