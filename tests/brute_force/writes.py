"""Brute-force reference implementations that replay write logs sequentially."""

from __future__ import annotations

from collections import Counter
from copy import deepcopy
from datetime import datetime, timedelta

import regex

from tests.brute_force.common import (
    DECIMAL,
    INTEGER,
    address,
    get_path,
    group_by,
    parse_json_object,
    iter_scalars,
    string,
    tokens,
)


def read_price(value):
    is_number = type(value) in (int, float) or (
        isinstance(value, str) and DECIMAL.fullmatch(value)
    )
    return float(value) if is_number else None


def _parse_stock(value):
    is_integer = type(value) is int or (
        isinstance(value, str) and INTEGER.fullmatch(value)
    )
    return int(value) if is_integer and -(2**63) <= int(value) < 2**63 else None


def _parse_active(value):
    return (
        value
        if isinstance(value, bool)
        else {"true": True, "false": False}.get(string(value))
    )


def _parse_published_at(value):
    try:
        if type(value) is int:
            return datetime(1970, 1, 1) + timedelta(milliseconds=value)
        if regex.fullmatch(r"\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\d)?", string(value) or ""):
            return datetime.fromisoformat(value)
    except (ValueError, OverflowError):
        pass
    return None


def read_bulk_lines(tables, id_field="id"):
    """Yield the distinct bulk lines with their parsed ``document`` and ``doc_id``."""
    for line in tables.calls("bulk_docs"):
        document = parse_json_object(line["payload"])
        raw_id = get_path(document, id_field)
        yield line | {
            "document": document,
            "doc_id": (
                str(raw_id) if type(raw_id) in (str, int) and raw_id != "" else None
            ),
        }


def _get_latest_lines(tables):
    return {
        address(line): line
        for line in read_bulk_lines(tables)
        if line["doc_id"] is not None
    }


def merge_changes(base, changes):
    result = dict(base) if isinstance(base, dict) else {}
    for name, value in changes.items():
        result[name] = (
            merge_changes(result.get(name), value) if isinstance(value, dict) else value
        )
    return result


def apply_write(store, write):
    """Apply a write to the store in place and return its outcome. ``_by`` holds a document's last write ID."""
    doc_key = address(write)
    op = write["op"]
    payload = parse_json_object(write["payload"])
    existed = doc_key in store
    if op == "save" and payload is not None:
        if write["doc_id"] is not None:
            store[doc_key] = payload | {"_by": write["write_id"]}
        return "replaced" if existed else "created"
    if op == "delete" and write["doc_id"] is not None:
        store.pop(doc_key, None)
        return "deleted" if existed else "not_found"
    if (
        op == "update"
        and write["doc_id"] is not None
        and isinstance(get_path(payload, "doc"), dict)
    ):
        if existed:
            store[doc_key] = merge_changes(store[doc_key], payload["doc"]) | {
                "_by": write["write_id"]
            }
        return "updated" if existed else "missing"
    return "invalid"


def _replay_writes(tables):
    store = tables.store()
    for write in tables.calls("doc_writes"):
        apply_write(store, write)
    return store


def to_stored_document(doc_key, document):
    """Extract and normalize the searchable fields of a document, which may come from a raw payload."""
    tags = document.get("tags")
    published_at = document.get("published_at")
    return dict(zip(("index_name", "index_type", "doc_id"), doc_key)) | {
        **{
            name: string(document.get(name))
            for name in ("title", "body", "code", "status")
        },
        "tags": (
            [tags]
            if isinstance(tags, str)
            else list(map(string, tags)) if isinstance(tags, list) else None
        ),
        "price": read_price(document.get("price")),
        "stock": _parse_stock(document.get("stock")),
        "published_at": (
            published_at
            if isinstance(published_at, datetime)
            else _parse_published_at(published_at)
        ),
        "seller": {"name": string(get_path(document, "seller.name"))},
        "extra": document.get("extra"),
    }


def summarize_document(doc_key, document):
    string_values = [
        string(get_path(document, path)) for path in ("title", "status", "seller.city")
    ]
    return (
        *doc_key,
        document.get("_by"),
        *string_values,
        read_price(document.get("price")),
    )


def bulk_save_documents(tables):
    saved_docs = {
        doc_key: line["document"] | {"_by": line["line_id"]}
        for doc_key, line in _get_latest_lines(tables).items()
    }
    for doc_key, document in (tables.store() | saved_docs).items():
        *leading_values, _, price = summarize_document(doc_key, document)
        yield (*leading_values, price)


def bulk_save_report(tables):
    existing_keys, outcomes = set(tables.store()), []
    for line in read_bulk_lines(tables):
        if line["doc_id"] is None:
            outcomes.append(
                (line["batch_id"], "invalid" if line["document"] is None else "skipped")
            )
        else:
            outcomes.append(
                (
                    line["batch_id"],
                    "replaced" if address(line) in existing_keys else "created",
                )
            )
            existing_keys.add(address(line))
    for batch_id, lines in group_by(outcomes, lambda pair: pair[0]).items():
        counts = [
            lines.count((batch_id, outcome))
            for outcome in ("invalid", "skipped", "created", "replaced")
        ]
        yield batch_id, len(lines), *counts, counts[0] == 0 and counts[2] + counts[
            3
        ] > 0


def save_list_by_id_field(tables):
    for doc_key, lines in group_by(read_bulk_lines(tables, "code"), address).items():
        if doc_key[2] is not None:
            yield *doc_key, lines[-1]["line_id"], len(lines), string(
                lines[-1]["document"].get("title")
            )


def update_documents(tables):
    store, update_counts = tables.store(), Counter()
    for write in tables.calls("doc_writes"):
        if write["op"] == "update" and apply_write(store, write) == "updated":
            update_counts[address(write)] += 1
    for doc_key, document in store.items():
        tags = to_stored_document(doc_key, document)["tags"]
        days = get_path(document, "seller.shipping.days")
        *_, title, _, city, price = summarize_document(doc_key, document)
        yield *doc_key, update_counts[doc_key], title, price, tags, city, (
            days if type(days) is int else None
        )


def replay_write_log(tables):
    return (
        summarize_document(doc_key, document)
        for doc_key, document in _replay_writes(tables).items()
    )


def stream_apply_writes(tables):
    return (row[:6] for row in replay_write_log(tables))


def write_outcomes(tables):
    store = tables.store()
    for write in tables.calls("doc_writes"):
        outcome = apply_write(store, write)
        yield write["write_id"], outcome, outcome not in ("invalid", "missing")


def search_after_writes(tables):
    def find_matching_keys(store):
        live_titles = {
            doc_key: tokens(string(document.get("title")))
            for doc_key, document in store.items()
            if document.get("status") == "live"
        }
        return {
            doc_key
            for doc_key, terms in live_titles.items()
            if "kettle" in terms or "lantern" in terms
        }

    final_store = _replay_writes(tables)
    before = find_matching_keys(tables.store())
    after = find_matching_keys(final_store)
    for doc_key in before | after:
        change = (
            "entered"
            if doc_key not in before
            else "stayed" if doc_key in after else "left"
        )
        yield *doc_key, change, string(get_path(final_store.get(doc_key), "title"))


def get_as_of_writes(tables):
    store = tables.store()
    writes_by_key = group_by(tables.calls("doc_writes"), address)
    for request in tables.calls("get_requests"):
        if request["doc_id"] is not None:
            write_id = None
            document = store.get(address(request))
            for write in writes_by_key[address(request)]:
                saved_doc = (
                    parse_json_object(write["payload"])
                    if write["op"] == "save"
                    else None
                )
                if write["sent_at"] <= request["sent_at"] and (
                    saved_doc is not None or write["op"] == "delete"
                ):
                    write_id, document = write["write_id"], saved_doc
            yield request["get_id"], write_id, document is not None, string(
                get_path(document, "title")
            )


def create_index_and_load(tables):
    parsers = {
        "price": read_price,
        "stock": _parse_stock,
        "active": _parse_active,
        "published_at": _parse_published_at,
    }
    for line in read_bulk_lines(tables):
        raw_values = {name: get_path(line["document"], name) for name in parsers}
        errors = ["bad_json"] * (line["document"] is None) + ["no_id"] * (
            line["doc_id"] is None
        )
        errors += [
            f"bad_{name}"
            for name, parse in parsers.items()
            if raw_values[name] is not None and parse(raw_values[name]) is None
        ]
        if errors:
            yield line["line_id"], errors[0], None, None, None, None, None
        else:
            yield line["line_id"], "loaded", line["doc_id"], *(
                parse(raw_values[name]) for name, parse in parsers.items()
            )


def _has_mapping_definition(command):
    return command["index_type"] is not None and isinstance(
        get_path(parse_json_object(command["mappings"]), "properties"), dict
    )


def manage_indexes(tables):
    existing = set()
    for command in tables.calls("index_commands"):
        name, op = command["index_name"], command["op"]
        succeeded = name in existing
        if op == "create":
            succeeded = name not in existing and (
                command["mappings"] is None or _has_mapping_definition(command)
            )
            existing.add(name)
        elif op == "delete":
            existing.discard(name)
        if op in ("create", "exists", "delete"):
            yield command["command_id"], name, op, succeeded, name in existing


def _mapping_history(tables):
    """Yield (command ID, index name, mappings snapshot) after each index command.

    Each snapshot is ``{index type: {field path: [field type, defining command ID, conflict count]}}``.
    """

    def flatten_mapping(entry, path):
        if isinstance(get_path(entry, "properties"), dict):
            for name, child in entry["properties"].items():
                yield from flatten_mapping(child, (*path, name))
        elif isinstance(get_path(entry, "type"), str):
            yield ".".join(path), entry["type"]

    mappings_by_index = {}
    for command in tables.calls("index_commands"):
        name, op = command["index_name"], command["op"]
        can_apply_mapping = op == (
            "put_mapping" if name in mappings_by_index else "create"
        )
        if op == "create":
            mappings_by_index.setdefault(name, {})
        elif op == "delete":
            mappings_by_index.pop(name, None)
        if can_apply_mapping and _has_mapping_definition(command):
            existing_fields = mappings_by_index[name].setdefault(
                command["index_type"], {}
            )
            incoming_fields = dict(
                flatten_mapping(parse_json_object(command["mappings"]), ())
            )
            conflicts = [
                path
                for path in incoming_fields
                if path in existing_fields
                and existing_fields[path][0] != incoming_fields[path]
            ]
            for path in conflicts:
                existing_fields[path][2] += 1
            for path in () if conflicts else incoming_fields:
                existing_fields.setdefault(
                    path, [incoming_fields[path], command["command_id"], 0]
                )
        yield command["command_id"], name, deepcopy(mappings_by_index.get(name, {}))


def put_mappings(tables):
    for name, mappings in {
        name: mappings for _, name, mappings in _mapping_history(tables)
    }.items():
        yield from (
            (name, index_type, path, *metadata)
            for index_type, fields in mappings.items()
            for path, metadata in fields.items()
        )


TYPE_VALIDATORS = {
    **dict.fromkeys(("text", "keyword"), lambda value: not isinstance(value, dict)),
    "double": lambda value: read_price(value) is not None,
    "long": lambda value: _parse_stock(value) is not None,
    "integer": lambda value: _parse_stock(value) is not None
    and -(2**31) <= _parse_stock(value) < 2**31,
    "boolean": lambda value: _parse_active(value) is not None,
    "date": lambda value: type(value) is int or _parse_published_at(value) is not None,
}


def make_mapping_violation_finder(tables):
    """Return a function that validates a document against the mapping in effect at the time of a call.

    It takes (call, call ID, document) and returns the lexicographically first invalid field path, or None.
    """
    history = group_by(_mapping_history(tables), lambda entry: entry[1])

    def get_values_at_path(value, path):
        if isinstance(value, list):
            return [
                item for element in value for item in get_values_at_path(element, path)
            ]
        return (
            []
            if value is None
            else (
                get_values_at_path(get_path(value, path[0]), path[1:])
                if path
                else [value]
            )
        )

    def find_first_violation(call, call_id, document):
        mappings = [
            {},
            *(
                mappings
                for command_id, _, mappings in history[call["index_name"]]
                if command_id <= call_id
            ),
        ][-1]
        validators = [
            (path, TYPE_VALIDATORS[field_type])
            for path, (field_type, *_) in mappings.get(call["index_type"], {}).items()
            if field_type in TYPE_VALIDATORS
        ]
        return min(
            (
                path
                for path, is_valid in validators
                if not all(map(is_valid, get_values_at_path(document, path.split("."))))
            ),
            default=None,
        )

    return find_first_violation


def load_under_mappings(tables):
    find_first_violation = make_mapping_violation_finder(tables)
    for line in read_bulk_lines(tables):
        if line["doc_id"] is None:
            yield line["line_id"], (
                "bad_json" if line["document"] is None else "no_id"
            ), None
        else:
            path = find_first_violation(line, line["line_id"], line["document"])
            yield line["line_id"], "bad_field" if path else "loaded", path


def search_under_mappings(tables):
    field_types = {row[:3]: row[3] for row in put_mappings(tables)}
    docs_by_index = group_by(
        sorted(tables.rows("stored_docs"), key=address),
        lambda document: document["index_name"],
    )

    def get_indexed_terms(document, field):
        values = [value for _, value in iter_scalars(get_path(document, field))]
        return {"text": tokens(" ".join(values)), "keyword": values}.get(
            field_types.get((*address(document)[:2], field), "text"), ()
        )

    for query in tables.calls("field_queries"):
        field, value = query["field_name"], (query["field_value"] or "").lower()
        predicate = {"term": str.__eq__, "prefix": str.startswith}.get(
            query["query_type"]
        )
        if predicate and field in (
            "title",
            "body",
            "code",
            "status",
            "tags",
            "seller.name",
            "seller.city",
        ):
            hits = [
                document
                for document in docs_by_index[query["index_name"]]
                if any(
                    predicate(term, value)
                    for term in get_indexed_terms(document, field)
                )
            ]
            yield query["query_id"], len(hits), [
                "/".join(address(hit)[1:]) for hit in hits[:10]
            ]


def upsert_documents(tables):
    store = tables.store()
    created_by = {}
    update_counts = Counter()
    for call in tables.calls("doc_upserts"):
        doc_key, payload = address(call), parse_json_object(call["payload"])
        if call["doc_id"] is not None and isinstance(get_path(payload, "doc"), dict):
            upsert_doc = (
                payload["doc"]
                if payload.get("doc_as_upsert") is True
                else payload.get("upsert")
            )
            if doc_key in store:
                store[doc_key], update_counts[doc_key] = (
                    merge_changes(store[doc_key], payload["doc"]),
                    update_counts[doc_key] + 1,
                )
            elif isinstance(upsert_doc, dict):
                store[doc_key], created_by[doc_key] = upsert_doc, call["upsert_id"]
    return (
        (
            *doc_key,
            created_by.get(doc_key),
            update_counts[doc_key],
            *summarize_document(doc_key, document)[4:],
        )
        for doc_key, document in store.items()
    )


def save_nested_records(tables):
    customers = {
        customer["c_custkey"]: customer for customer in tables.rows("customer")
    }
    lines_by_order = group_by(tables.rows("lineitem"), lambda line: line["l_orderkey"])
    for order in tables.rows("orders"):
        customer, lines = (
            customers.get(order["o_custkey"]),
            lines_by_order[order["o_orderkey"]],
        )
        is_returned = any("r" in tokens(line["l_returnflag"]) for line in lines)
        is_large = any(40 < (line["l_quantity"] or 0) < 50 for line in lines)
        if (
            is_returned
            and is_large
            and "machinery" not in tokens(get_path(customer, "c_mktsegment"))
        ):
            part_keys = sorted(
                line["l_partkey"] for line in lines if line["l_partkey"] is not None
            )
            yield str(order["o_orderkey"]), order["o_totalprice"], get_path(
                customer, "c_name"
            ), len(lines), part_keys


def infer_mappings(tables):
    type_names = {str: "text", bool: "boolean", int: "long", float: "double"}
    observations = [
        (line["index_name"], ".".join(path), line["line_id"], type_names[type(value)])
        for line in read_bulk_lines(tables)
        for path, value in iter_scalars(line["document"])
    ]
    for field, values in group_by(observations, lambda value: value[:2]).items():
        inferred_type = values[0][3]
        yield *field, inferred_type, len({value[2] for value in values}), len(
            {value[2] for value in values if value[3] != inferred_type}
        )


def _title_tokens(store):
    return [
        (doc_key, token)
        for doc_key, document in store.items()
        for token in tokens(string(document.get("title")))
    ]


def _saved_documents(tables):
    return {
        doc_key: line["document"] for doc_key, line in _get_latest_lines(tables).items()
    }


def refresh_term_statistics(tables):
    stores = tables.store(), tables.store() | _saved_documents(tables)
    before, after = (
        Counter((doc_key[0], token) for doc_key, token in set(_title_tokens(store)))
        for store in stores
    )
    return (
        (*term, before[term], after[term])
        for term in before | after
        if before[term] != after[term]
    )


def stream_term_statistics(tables):
    occurrences_by_term = group_by(
        _title_tokens(_saved_documents(tables)), lambda pair: (pair[0][0], pair[1])
    )
    return (
        (*term, len(set(occurrences)), len(occurrences))
        for term, occurrences in occurrences_by_term.items()
    )


def stream_bulk_ingest(tables):
    for group_key, lines in group_by(
        read_bulk_lines(tables), lambda line: address(line)[:2]
    ).items():
        accepted = [line for line in lines if line["doc_id"] is not None]
        statuses = list(
            {
                line["doc_id"]: line["document"].get("status") for line in accepted
            }.values()
        )
        yield *group_key, len(statuses), len(accepted), len(lines) - len(
            accepted
        ), statuses.count("live")


def stream_saved_search_alerts(tables):
    for line in read_bulk_lines(tables):
        for saved_search in (
            tables.rows("saved_searches") if line["doc_id"] is not None else ()
        ):
            field = saved_search["field_name"]
            doc_terms = (
                tokens(string(line["document"].get(field)))
                if field in ("title", "body")
                else ()
            )
            must, should, must_not = (
                [
                    (term or "").lower() in doc_terms
                    for term in saved_search[occur] or ()
                ]
                for occur in ("must", "should", "must_not")
            )
            matches = (
                all(must)
                and not any(must_not)
                and (must or any(should) or (must_not and not should))
            )
            if matches and line["index_type"] in (
                saved_search["index_types"] or [line["index_type"]]
            ):
                yield saved_search["saved_id"], line["line_id"], *address(line)
