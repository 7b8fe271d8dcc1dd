"""Spark jobs for document search and document store maintenance."""

from shelfscan.errors import MappingError, RequestError
from shelfscan.operators.search import (
    find,
    respond,
    search,
    search_all_pages,
    search_list,
    search_map,
)
from shelfscan.plans.request import Clause, Highlight, Order, Page, SearchRequest
from shelfscan.schema import Kind, Mapping
from shelfscan.session import build_session, configure
from shelfscan.store import DocumentStore

__all__ = [
    "Clause",
    "DocumentStore",
    "Highlight",
    "Kind",
    "Mapping",
    "MappingError",
    "Order",
    "Page",
    "RequestError",
    "SearchRequest",
    "build_session",
    "configure",
    "find",
    "respond",
    "search",
    "search_all_pages",
    "search_list",
    "search_map",
]
