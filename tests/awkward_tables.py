"""Generate small edge-case tables. All data, including the malformed JSON, is synthetic.

The data is skewed: one collection, one document key and one search each account for about a third of their table's rows.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscan.sources.tables import SCHEMAS

WORDS = (
    "copper|Copper|kettle|KETTLE|kettles|ketle|lantern|lamp|Lamp|lanyard|blanket|the|the|and|oak|supply|teapot"
    "|free shipping|Free, shipping|free|very very very|very|cast iron|out of stock|broken|brøken|café|CAFÉ"
    "|cafe\u0301|Größe|grey|x_200|copper_kettle|don't|3.14|İstanbul|木架|𝐚kettle|k𝐚tze|a|ab|und|nicht"
).split("|")
SEPARATORS = (" ", " ", " ", ", ", "\n", "\t", " <i>", "🙂", "\xa0", " $1\\ ", '" ')
COLLECTIONS = ("market_main", "market_main", "help_center", "Shop", "shop", "*", "")
TYPES = ("product", "product", "review", "article", "Review")
CODES = (
    "kx-10000",
    "KX-10000",
    "kx-20000\n",
    "kx_1",
    "kz-1234\n",
    "AB-7",
    "a\\b",
    "a*b",
    "k.$",
    "",
    None,
)
STATUSES = ("live", "live", "LIVE", " live", "draft", "archived", "sold", None)
TAGS = (
    "sale",
    "Sale",
    "sale ",
    "limited edition",
    "clearance",
    "50%_off",
    "50 off",
    "",
    "🙂",
    "\uff5e",
    None,
)
PRICES = (
    -1.0,
    -0.0,
    0.0,
    4.99,
    5.0,
    19.5,
    20.0,
    20.0,
    150.0,
    399.0,
    1e10,
    1e300,
    2.0**63,
    1e-7,
    None,
)
STOCKS = (0, 1, 1, 19, 20, -3, 2**31, 2**53, 2**53 + 1, 2**63 - 1, -(2**63), None)
DAYS = (
    "2024-03-10T02:30:00",
    "2024-06-01",
    "2024-06-01T00:00:00.000001",
    "2024-09-01",
    "2025-02-01",
    "1969-12-31",
)
INVALID_JSON = (
    None,
    "",
    "null",
    "42",
    "[{}]",
    '{"id": 1',
    '{"id": 1} x',
    '{"id": 1},{"id": 2}',
    "{'id': 1}",
    '{"id": NaN}',
)
EXTRAS = (
    '{"color": ["dark Red", null, ["blue"]], "weight": 5}',
    '{"color": "reddish", "weight": "5", "title": "shadowed", "a.b": {}}',
    '{"weight": [1, [[9.5]]], "box": [{"inner": {"padded": true}}, {"inner": null}]}',
    '{"weight": 1e1, "box": {"inner": {"padded": "true", "gone": null}}, "big": 1E+18, "huge": 1e30}',
    '{"variants": [{"left": 0.0, "note": null}, [{"left": 2}]], "weight": 20.0, "zero": -0.0}',
    '{"variants": {"left": "0"}, "text": "\\"x\\":null,} 1.0 \\\\", "last": null, "list": [null, 2.50]}',
    '{\n"\\u0063olor": "RED"\n}',
    "{}",
    *INVALID_JSON[:6],
)
VALUES = {
    "term": (
        "Kettle",
        "copper",
        "live",
        "sale",
        "",
        "20",
        "-0.0",
        "1",
        "9007199254740993",
        "2147483648",
        "TRUE",
    ),
    "prefix": ("", "k", "La", "kett", "KX-1", "𝐚", "50%", "a\\", "CAF", "i"),
    "wildcard": (
        "*",
        "",
        "k?t*",
        "*ERN",
        "*e*l*",
        "?z-?????",
        "a\\*",
        "k.?",
        "50%_*",
        "k?tze",
        "**a",
        "?",
        "*\n",
    ),
    "regexp": (
        "lamp|kettles?",
        "(oak|lan).*",
        "(oak|lan)?the",
        "Lamp",
        "[a-",
        "a)(b",
        ".*",
        "k.tze",
        "ab?",
        "kx-[0-9]+.",
    ),
    "range": (
        *(
            "5#20",
            "-2#0.5",
            "19.5#20.5#1",
            "20#5",
            "2#4",
            "5#",
            "#5",
            "a#b",
            "1e1#99",
            "-3.5#-2.5",
        ),
        *(
            "9007199254740992#9007199254740993.5",
            "-99999999999999999999#99999999999999999999",
        ),
        *("2024-06-01#2024-09-01", "1900-01-01#2100-01-01", "2024-02-30#2025-01-01"),
    ),
    "match": ("copper kettle", "the KETTLE the", "?!", "café lamp", "live"),
    "match_phrase": ("free shipping", "very very", "Kettle", "--", "out of stock"),
    "multi_match": ("oak supply", "lantern"),
    "query_string": (
        *(
            "+copper -kettle",
            "lamp  lan*",
            '"free shipping" +title:k?t*',
            "-the",
            " ",
            "",
            "oak AND lamp",
            "+* -a",
        ),
        *(
            "ketle~1",
            "KETTEL~2",
            "ab~2",
            "ktze~1",
            '"unclosed',
            '"..."',
            "+",
            "code:a",
            "a\tb",
            '"a"b',
        ),
        *(
            "(oak lamp)^2 -(copper +the)",
            "price:[5 TO 20} stock:>=1",
            '"copper lamp"~3',
            "/l.*n/",
            '"very very"~1',
        ),
    ),
}
FIELDS = {
    "term": (
        "title",
        "body",
        "status",
        "tags",
        "code",
        "seller.city",
        "price",
        "stock",
        "ratings",
        "active",
        "colour",
    ),
    "range": ("price", "price", "stock", "stock", "ratings", "published_at", "code"),
    "multi_match": ("title,body", "title, seller.name,", "title", ",body"),
    **dict.fromkeys(
        ("prefix", "wildcard", "regexp"),
        ("title", "title", "body", "body", "code", "tags", "price"),
    ),
}
ANY_FIELDS = {
    "_id": ("7", 7),
    "_type": ("Review",),
    "title": ("kettle", "Kettle", "copper kettle", 3),
    "tags": ("Sale", "limited"),
    "stock": (1, 1.0, "1", True),
    "active": (True, "true", 1),
    "seller": ("oak",),
    "seller.shipping": (1,),
    "seller.shipping.fee": (20, 0),
    "color": ("red", "blue", "RED"),
    "weight": (5, "5", 10, 9.5),
    "box.inner": (True,),
    "box.inner.padded": (True, "true"),
    "variants.left": (0, "0", 2),
    "last": ("x",),
}


class _DataGenerator(random.Random):
    def some(self, factory, max_size: int) -> list:
        return [factory() for _ in range(self.randint(0, max_size))]

    def maybe(self, value, null_probability: float = 0.1):
        return None if self.random() < null_probability else value

    def text(self, max_words: int) -> str | None:
        return self.maybe(
            "".join(
                self.some(
                    lambda: self.choice(WORDS) + self.choice(SEPARATORS), max_words
                )
            ).removesuffix(" ")
        )

    def address(self) -> dict:
        doc_id = self.choice(
            (str(self.randint(1, 30)),) * 4 + ("007", "A12", "a12", "1" * 19)
        )
        return {
            "index_name": self.choice(COLLECTIONS),
            "index_type": self.choice(TYPES),
            "doc_id": doc_id,
        }

    def busy_address(self) -> dict:
        hot_key = {"index_name": "market_main", "index_type": "product", "doc_id": "7"}
        return hot_key if self.random() < 0.33 else self.address()

    def content(self) -> dict:
        shipping = {"days": self.maybe(self.randint(1, 11)), "fee": self.choice(PRICES)}
        seller = {
            "name": self.text(2),
            "city": self.choice(("velmora", "Velmora", None)),
            "shipping": self.maybe(shipping),
        }
        return {
            "title": self.text(5),
            "body": self.text(self.choice((8, 20, 20, 150))),
            "code": self.choice(CODES),
            "status": self.choice(STATUSES),
            "tags": self.maybe(self.some(lambda: self.choice(TAGS), 3)),
            "price": self.choice(PRICES),
            "stock": self.choice(STOCKS),
            "ratings": self.maybe(self.some(lambda: self.maybe(self.randint(1, 5)), 3)),
            "active": self.choice((True, False, None)),
            "published_at": self.maybe(self.choice(DAYS)),
            "seller": self.maybe(seller),
        }

    def stored_doc(self) -> dict:
        content = self.content()
        published_at = content["published_at"] and datetime.fromisoformat(
            content["published_at"]
        )
        return (
            self.address()
            | content
            | {"published_at": published_at, "extra": self.choice(EXTRAS)}
        )

    def payload(self) -> dict:
        edge_cases = {
            "title": (7, ["kettle"], {"a": "kettle"}),
            "price": ("12.50", "-3", "1e3", "12.5\n", "$4", True, 20, [1]),
            "stock": ("-12", "1.0", 1.0, 2**63, str(2**63), "many"),
            "active": ("true", "TRUE", 1),
            "published_at": (
                1_700_000_000_123,
                -1,
                "2023-02-30",
                "2024-01-01T24:00:00",
                "2024-01-01 10:00:00",
                1.5,
            ),
            "tags": ("lone", 5, {"a": 1}),
            "code": (12, 1.0),
            "seller": (
                "text",
                {},
                {"city": None},
                {"shipping": {"days": "3"}},
                {"shipping": {}},
                {"shipping": 1},
            ),
            "box": (
                None,
                1,
                {"a": {"b": 1}},
                {"a": {"c": [2.5, "x", [True]]}},
                {"a": None},
                {},
                [],
            ),
        }
        return self.content() | {
            name: self.choice(edge_cases[name])
            for name in self.sample(sorted(edge_cases), 2)
        }

    def json(self, value: object) -> str | None:
        serialized = json.dumps(
            value, ensure_ascii=self.random() < 0.5, indent=self.choice((None, None, 1))
        )
        return self.choice(INVALID_JSON) if self.random() < 0.08 else serialized

    def bulk_doc(self) -> dict:
        doc_key = self.busy_address()
        original_id = doc_key.pop("doc_id")
        doc_id = self.choice(
            (original_id,) * 12 + (7, -7, 10**25, "", None, 7.0, True, [7])
        )
        return doc_key | {
            "batch_id": self.randint(1, 40),
            "payload": self.json({"id": doc_id} | self.payload()),
        }

    def doc_write(self) -> dict:
        op, payload = (
            self.choice(("save", "save", "delete", *["update"] * 7, "Save")),
            self.payload(),
        )
        if op == "update":
            updates = {
                name: payload[name]
                for name in payload
                if self.random() < 0.25 or name == "box"
            }
            payload = self.choice(
                ({"doc": updates},) * 10 + (updates, {"doc": None}, {"doc": [updates]})
            )
        doc_key = self.busy_address()
        return doc_key | {
            "doc_id": self.maybe(doc_key["doc_id"], 0.05),
            "op": op,
            "payload": self.json(payload),
        }

    def raw_form(self, depth: int) -> dict:
        if depth and self.random() < 0.6:
            clause_types = self.sample(
                ("must", "filter", "should", "must_not"), self.randint(0, 2)
            )
            return {
                "bool": {
                    name: self.some(lambda: self.raw_form(depth - 1), 2)
                    for name in clause_types
                }
            }
        bounds = {
            name: self.choice((0, 5, 19.5, 20, 2**53, 1e19))
            for name in self.sample(("gt", "gte", "lt", "lte"), 2)
        }
        common_queries = (
            {
                "term": {
                    self.choice(("status", "code", "tags")): self.choice(
                        ("live", "LIVE", "sale", "", "AB-7")
                    )
                }
            },
            {"range": {self.choice(("price", "stock")): bounds}},
            {"match": {self.choice(("title", "body")): self.choice(VALUES["match"])}},
        )
        rare_queries = (
            {"match_all": {}},
            {"term": {"colour": "red"}},
            {"term": {"stock": 1}},
            {"terms": {"tags": ["sale", "Sale"]}},
            {"exists": {"field": "tags"}},
            {"ids": {"values": ["7", 12]}},
            {"fuzzy": {"title": {"value": "ketle", "fuzziness": 1, "boost": 2}}},
            {"range": {"code": {"gte": "k", "lt": "kx_"}}},
            {"range": {"published_at": {"gt": "2024-06-01"}}},
            {"match": {"body": {"query": "copper the", "operator": "and"}}},
            {"multi_match": {"query": "oak lamp", "fields": ["title^2", "body"]}},
            {"query_string": {"query": "oak AND NOT lamp"}},
            {"constant_score": {"filter": {"wildcard": {"code": "k*"}}, "boost": 3}},
            {
                "dis_max": {
                    "queries": [
                        {"prefix": {"title": "la"}},
                        {"match_phrase": {"body": "cast iron"}},
                    ]
                }
            },
            {"geo_shape": {}},
            {},
        )
        return self.choice(common_queries if self.random() < 0.75 else rare_queries)

    def purge_request(self) -> dict:
        return self.address() | {
            "raw_query": self.json({"query": self.raw_form(self.choice((0, 0, 0, 1)))})
        }

    def properties(self, depth: int) -> dict:
        field_mappings = (
            {"type": "text"},
            {"type": "keyword"},
            {"type": "long"},
            {"type": 5},
            "text",
        )
        names = self.sample(("title", "tags", "stock", "box", "a"), self.randint(0, 3))
        nested = [self.properties(depth - 1)] if depth else []
        return {
            "properties": {
                name: self.choice((*field_mappings, *nested)) for name in names
            }
        }

    def index_command(self) -> dict:
        return {
            "op": self.choice(
                (
                    "create",
                    "create",
                    "create",
                    "exists",
                    "delete",
                    "drop",
                    *["put_mapping"] * 16,
                )
            ),
            "index_name": self.choice(COLLECTIONS),
            "index_type": self.maybe(self.choice(TYPES[:3])),
            "mappings": self.json(
                self.choice((self.properties(2),) * 9 + ({"properties": []},))
            ),
        }

    def get_request(self) -> dict:
        doc_key = self.busy_address()
        doc_ids = self.maybe(
            self.some(lambda: self.maybe(self.address()["doc_id"], 0.03), 8), 0.4
        )
        return doc_key | {
            "doc_id": self.maybe(doc_key["doc_id"], 0.3),
            "doc_ids": doc_ids,
        }

    def clause(
        self,
        query_types: tuple[str, ...] = tuple(VALUES),
        fields: tuple[str, ...] | None = None,
    ) -> dict:
        query_type = self.choice(query_types)
        return {
            "query_type": self.maybe(query_type, 0.02),
            "field_name": self.maybe(
                self.choice(fields or FIELDS.get(query_type, ("title", "body"))), 0.02
            ),
            "field_value": self.maybe(self.choice(VALUES.get(query_type, ("x",)))),
        }

    def paging(self) -> dict | None:
        page_num = self.choice((None, -1, 0, 1, 1, 2, 3, 40))
        page_size = self.choice((None, -5, 0, 1, 3, 3, 50))
        return self.maybe(
            {
                "enabled": self.choice((True, True, False, None)),
                "page_num": page_num,
                "page_size": page_size,
            },
            0.3,
        )

    def search_request(self) -> dict:
        text_fields = ("title", "body")
        clause_args = self.choice(
            (
                (("match",), text_fields),
                (("term", "prefix", "match"), text_fields),
                (("match_all", "term"),),
                (),
                (),
                (),
            )
        )
        sort_fields = ("price", "stock", "published_at") * 2 + (
            "status",
            "code",
            "ratings",
            "title",
            None,
        )
        directions = ("asc", "desc", "desc", "DESC", None)
        options = {
            "from": self.randint(0, 4),
            "size": self.randint(0, 6),
            "sort": [{self.choice(sort_fields[:7]): "desc"}],
        }
        raw_body = {"query": self.raw_form(self.choice((0, 4)))} | dict(
            self.sample(sorted(options.items()), self.randint(0, 3))
        )
        highlight = {
            "enabled": self.choice((True, True, True, False, None)),
            "field_name": self.choice(("title", "body", "body", "code", None)),
            "pre_tag": self.choice((None, "$1[", "")),
            "post_tag": self.choice((None, "]\\")),
        }
        return {
            "index_names": self.some(
                lambda: self.maybe(self.choice((*COLLECTIONS, "nowhere")), 0.03), 3
            ),
            "index_types": self.some(lambda: self.maybe(self.choice(TYPES), 0.03), 2),
            "raw_query": self.maybe(self.json(raw_body), 0.6),
            "search_value": self.maybe("Copper", 0.5),
            **{
                name: self.maybe(
                    self.some(lambda: self.maybe(self.clause(*clause_args), 0.01), 2),
                    0.3,
                )
                for name in ("must", "should", "must_not")
            },
            "sort_by": self.maybe(
                self.some(
                    lambda: self.maybe(
                        {
                            "field_name": self.choice(sort_fields),
                            "direction": self.choice(directions),
                        }
                    ),
                    3,
                ),
                0.5,
            ),
            "paging": self.paging(),
            "highlight": self.maybe(highlight),
        }

    def text_search(self) -> dict:
        return {
            "call_id": self.randint(1, 70),
            "index_name": self.choice((*COLLECTIONS, "nowhere")),
            "search_text": self.choice(
                ("copper kettle", self.text(2), self.text(9), "zzz", "zzz lamp")
            ),
            "paging": self.paging(),
            "took_ms": self.maybe(self.randint(0, 2**31 - 1)),
        }

    def field_query(self) -> dict:
        query_types = ("term", "prefix", "wildcard", "regexp", "range", "query_string")
        return {"index_name": self.choice((*COLLECTIONS, "nowhere"))} | self.clause(
            query_types
        )

    def saved_search(self) -> dict:
        return {
            "index_types": self.some(lambda: self.choice(TYPES), 2),
            "field_name": self.choice(("title", "title", "body", "body", "code")),
            **{
                name: self.maybe(
                    self.some(lambda: self.maybe(self.choice(WORDS), 0.05), 2), 0.3
                )
                for name in ("must", "should", "must_not")
            },
        }

    def any_field_form(self, depth: int) -> dict:
        if depth and self.random() < 0.5:
            clause_types = self.sample(("must", "must_not"), self.randint(0, 2))
            return {
                "bool": {
                    name: self.some(lambda: self.any_field_form(depth - 1), 2)
                    for name in clause_types
                }
            }
        field, values = self.choice(list(ANY_FIELDS.items()))
        bounds = {
            self.choice(operators): self.choice((0, 2, 5, 9.5, 20))
            for operators in (("gt", "gte"), ("lt", "lte"))
        }
        term_queries = [{"term": {field: value}} for value in values]
        return self.choice(
            (*term_queries, {"range": {field: bounds}}, {"exists": {"field": field}})
        )

    def options(self, **choices: tuple) -> dict:
        return {
            name: self.choice(values)
            for name, values in choices.items()
            if self.random() < 0.4
        }

    def raw_request(self) -> dict:
        field = self.choice(("title", "body"))
        text = self.choice(
            (
                *VALUES["match"],
                "ketlte cpoepr lamp",
                "ba",
                "ekttel the",
                "lmap lmap oak",
            )
        )
        match_options = self.options(
            operator=("AND", "or"),
            minimum_should_match=(2, "2", "67%", 0),
            fuzziness=(1, "2", "AUTO"),
            fuzzy_transpositions=(True, False),
        )
        fields = self.sample(("title^2", "body", "seller.name^0.5"), 2)
        search_options = self.options(
            min_score=(0.5, 2),
            post_filter=({"term": {"tags": "sale"}},),
            size=(0, 3),
            **{"from": (2,)},
        )
        source_filters = (
            True,
            False,
            [],
            "box",
            ["*.fee", "s*s", "color"],
            {"includes": ["*e*"], "excludes": ["seller.ship*"]},
        )
        search_bodies = (
            {"query": {"match": {field: {"query": text} | match_options}}},
            {
                "query": {
                    "match_phrase_prefix": {
                        field: {
                            "query": self.choice(("free s", "very very v", "ke", "?"))
                        }
                    }
                }
            },
            {
                "query": {
                    "multi_match": {"query": text, "fields": fields}
                    | self.options(tie_breaker=(0.3, 1))
                }
            }
            | search_options,
            {
                "query": {
                    "multi_match": {
                        "query": "red oak",
                        "fields": self.sample(("sel*", "color^2", "_all"), 2),
                    }
                }
            },
            {
                "query": {
                    "query_string": {"query": "the lamp OR color:red"}
                    | self.options(default_operator=("and",))
                }
            },
            {"_source": self.choice(source_filters)}
            | self.options(size=(0, 30), query=({"match_all": {}},)),
        )
        op = self.choice(("purge", *["search"] * 5))
        body = (
            {"query": self.any_field_form(3)}
            if op == "purge" or self.random() < 0.3
            else self.choice(search_bodies)
        )
        doc_key = self.address()
        return doc_key | {
            "index_type": self.maybe(doc_key["index_type"], 0.5),
            "op": op,
            "raw_query": self.json(body),
        }

    def doc_upsert(self) -> dict:
        updates = {
            name: value for name, value in self.payload().items() if self.random() < 0.3
        }
        options = self.options(
            doc_as_upsert=(True, False, "true"), upsert=(self.payload(), {}, None, [{}])
        )
        return self.doc_write() | {
            "payload": self.json({"doc": self.maybe(updates)} | options)
        }

    def log(self, id_column: str, row_factory, num_calls: int) -> list[dict]:
        """Generate a shuffled call log with duplicate rows and timestamps that tie or are out of ID order."""
        rows = [
            row_factory()
            | {
                id_column: call_id,
                "sent_at": datetime(2025, 3, 1)
                + timedelta(hours=call_id // 1500 - self.randint(0, 30)),
            }
            for call_id in self.sample(range(1_000_000), num_calls)
        ]
        rows += self.sample(rows, num_calls // 10)
        self.shuffle(rows)
        return rows


def write_table(
    output_dir: Path, table_name: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write rows to Parquet using the table's declared schema, if any. Missing keys become nulls."""
    schema = SCHEMAS.get(table_name)
    if schema is not None:
        schema = to_arrow_schema(
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        output_dir / f"{file_name or table_name}.parquet",
    )


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Generate and write the input tables for all jobs."""
    generator = _DataGenerator(seed)
    docs_by_key = {
        (row["index_name"], row["index_type"], row["doc_id"]): row
        for row in (generator.stored_doc() for _ in range(700))
    }
    searches = generator.log("search_id", generator.text_search, 150)
    judged_searches = [searches[0]] * 30 + searches[:60]
    tables = {
        "stored_docs": list(docs_by_key.values()),
        "bulk_docs": generator.log("line_id", generator.bulk_doc, 300),
        "doc_writes": generator.log("write_id", generator.doc_write, 900),
        "purge_requests": generator.log("purge_id", generator.purge_request, 50),
        "index_commands": generator.log("command_id", generator.index_command, 300),
        "get_requests": generator.log("get_id", generator.get_request, 300),
        "search_requests": generator.log("request_id", generator.search_request, 600),
        "text_searches": searches,
        "field_queries": generator.log("query_id", generator.field_query, 900),
        "saved_searches": [
            generator.saved_search() | {"saved_id": i} for i in range(60)
        ],
        "judgments": [
            generator.address()
            | {
                "judgment_id": i,
                "search_id": generator.choice(judged_searches)["search_id"],
                "grade": generator.maybe(generator.randint(0, 3)),
            }
            for i in range(1200)
        ],
        "documents": [
            {"doc_id": i, "text": generator.text(30), "lang": generator.maybe("de")}
            for i in range(200)
        ],
        "benchmark": [{"item_id": i, "text": generator.text(15)} for i in range(20)],
        "pages": [
            {
                "page_id": i,
                "url": generator.choice(("https://a.example/DE", "dev", None)),
            }
            for i in range(9)
        ],
        "conversations": [
            {
                "conv_id": 1,
                "turn": generator.maybe(2, 0.3),
                "role": "user",
                "text": generator.text(30),
            }
            for _ in range(30)
        ],
        "orders": [
            {
                "o_orderkey": i,
                "o_orderstatus": generator.choice(("F", "F", "f", None)),
                "o_totalprice": generator.choice((100_000.0, 2e5, 3e5, None)),
                "o_orderpriority": generator.choice(("1", "b", "B", None)),
            }
            for i in range(220)
        ],
    }
    tables |= {
        "raw_requests": generator.log("raw_id", generator.raw_request, 500),
        "search_strings": generator.log(
            "query_id",
            lambda: generator.field_query() | generator.clause(("query_string",)),
            80,
        ),
        "doc_upserts": generator.log("upsert_id", generator.doc_upsert, 600),
        "composite_requests": generator.log(
            "request_id",
            lambda: generator.search_request() | {"call_id": generator.randint(1, 150)},
            300,
        ),
        "orders": [
            order | {"o_custkey": generator.maybe(generator.randint(0, 12))}
            for order in tables["orders"]
        ],
        "customer": [
            {
                "c_custkey": key,
                "c_name": generator.text(2),
                "c_mktsegment": generator.choice(("MACHINERY", "machinery_2", None)),
            }
            for key in range(10)
        ],
        "lineitem": [
            {
                "l_orderkey": generator.randint(0, 200),
                "l_partkey": generator.maybe(generator.randint(1, 4)),
                "l_quantity": generator.choice((40.0, 45.0, 50.0, None)),
                "l_returnflag": generator.choice(("R", "A", "RR", None)),
            }
            for _ in range(500)
        ],
    }
    for table_name, rows in tables.items():
        write_table(output_dir, table_name, rows)
