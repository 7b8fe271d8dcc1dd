"""Test column functions against pure-Python reference implementations on generated inputs."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, lit, regexp_like

from shelfscan.functions import patterns
from shelfscan.functions.json_read import json_id, json_object, json_string
from shelfscan.functions.json_write import document_json
from shelfscan.functions.nesting import parse_object
from shelfscan.functions.text import term_frequencies, tokenize, tokens
from tests.awkward_tables import SEPARATORS, WORDS
from tests.brute_force.matching import distance

SHAPES = [
    "<0",
    "<1",
    "<2",
    "<3",
    ">1",
    ">2",
    ">3",
    "+2",
    "+3",
    f"~{patterns.SAMPLE_LENGTH}",
]


def generate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def find_matching_terms(spark, queries, terms, predicate):
    """Map each query string to the terms that satisfy ``predicate(query, term)``."""
    df = spark.createDataFrame(
        [(text, terms) for text in queries], "text string, terms array<string>"
    )
    return dict(
        df.select(
            "text", F.filter("terms", lambda term: predicate(col("text"), term))
        ).collect()
    )


def shares_anchor(anchors, term):
    return arrays_overlap(anchors, patterns.term_anchors(term, SHAPES))


def test_query_and_document_tokenizers_agree(spark):
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choices([*WORDS, *SEPARATORS * 5, "ΟΔΟΣ", "½"], k=rng.randint(0, 12))
        )
        for _ in range(300)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    for text, words, counts in df.select(
        "text", tokens("text"), term_frequencies(tokens("text"))
    ).collect():
        assert words == tokenize(text)
        assert counts == sorted(Counter(words).items())


def test_wildcards_match_whole_terms_and_anchors_have_no_false_negatives(spark):
    def matches_wildcard(pattern, term):
        return shares_anchor(patterns.wildcard_anchors(pattern), term) & regexp_like(
            term, patterns.wildcard_regexp(pattern)
        )

    terms = generate_strings("a.\n", 4)
    for pattern, actual in find_matching_terms(
        spark, generate_strings("a.*?", 5), terms, matches_wildcard
    ).items():
        regexp = "".join(
            {"*": ".*", "?": ".", ".": r"\."}.get(char, char) for char in pattern
        )
        assert actual == [
            term for term in terms if re.fullmatch(regexp, term, re.DOTALL)
        ], pattern


def test_many_wildcards_avoid_catastrophic_backtracking(spark):
    regexp = patterns.wildcard_regexp(lit("*a" * 40 + "*b"))
    assert not spark.range(1).select(regexp_like(lit("a" * 200), regexp)).first()[0]


def test_regexp_anchors_have_no_false_negatives(spark):
    rng = random.Random(2)
    terms = generate_strings("ab|", 4)
    fragments = (
        "a",
        "b",
        "ab",
        "a?",
        "b*",
        "a+",
        "b{0}",
        "|",
        "(a|bb)",
        "(ab|)",
        "(a|b)?",
        "(?:b|a)",
        "[a|]",
        r"\|",
        ".",
    )
    regexps = {"".join(rng.choices(fragments, k=rng.randint(0, 4))) for _ in range(900)}
    actual = find_matching_terms(
        spark,
        regexps,
        terms,
        lambda regexp, term: shares_anchor(patterns.regexp_anchors(regexp), term),
    )
    for regexp, candidates in actual.items():
        assert {term for term in terms if re.fullmatch(regexp, term)} <= set(
            candidates
        ), regexp
    assert (
        sum(len(candidates) < len(terms) for candidates in actual.values())
        > len(actual) / 5
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_fuzzy_anchors_cover_all_terms_within_edit_distance(spark, edits):
    terms = generate_strings("ab𝐚", 4)
    actual = find_matching_terms(
        spark,
        terms,
        terms,
        lambda word, term: shares_anchor(
            patterns.fuzzy_anchors(word, lit(edits)), term
        ),
    )
    for word, candidates in actual.items():
        assert {
            term for term in terms if distance(word, term, swaps=True) <= edits
        } <= set(candidates), word


@pytest.mark.parametrize("edits", [1, 2])
def test_damerau_distance_matches_optimal_string_alignment(spark, edits):
    terms = generate_strings("ab𝐚", 4) + [
        "abcdef",
        "badcef",
        "bacdfe",
        "badcfe",
        "xbacdef",
        "abdcf",
        "cabdef",
    ]
    actual = find_matching_terms(
        spark,
        terms,
        terms,
        lambda word, term: patterns.within_damerau_distance(word, term, lit(edits)),
    )
    assert actual == {
        word: [term for term in terms if distance(word, term, swaps=True) <= edits]
        for word in terms
    }


def test_patterns_without_literal_prefix_or_suffix_use_infix_anchors(spark):
    anchors = patterns.wildcard_anchors(lit("*abc*")), patterns.regexp_anchors(
        lit(".*abc|.{12}xyz?")
    )
    assert spark.range(1).select(*anchors).first() == (["+abc"], ["+abc", "+xy"])


@pytest.mark.parametrize(
    "core",
    [
        '{"a": "]\\"[", "b": [1.5, {}]}',
        "NaN",
        "[1}",
        "[] []",
        "{[]: 1}",
        "-[]",
        '"open',
    ],
)
def test_json_parsing_is_independent_of_nesting_depth(core):
    shallow = parse_object('{"a":' + core + "}")
    deep = parse_object('{"a":' * 30_000 + core + "}" * 30_000)
    for _ in range(29_999):
        deep = deep and deep["a"]
    assert deep == shallow


def test_duplicate_json_key_keeps_last_value(spark):
    text = lit('{"id": 1, "title": "old", "id": 2, "title": "new"}')
    entries = json_object(text)
    assert spark.range(1).select(
        json_id(text, entries, "id"), json_string(entries["title"])
    ).first() == ("2", "new")


def test_whole_numbers_serialize_as_integers_in_any_schema(spark):
    df = spark.sql(
        """SELECT array(1.0D, 2.5D, NULL, -0.0D) AS list, map('a', 1e18D, 'b', NULL) AS entries,
                  double('NaN') AS undefined, named_struct('inner', array(named_struct('x', 3.0F))) AS nested"""
    )
    serialized = df.select(document_json(df.schema, extra=None)).first()[0]
    assert (
        serialized
        == '{"list":[1,2.5,null,0],"entries":{"a":1000000000000000000},"nested":{"inner":[{"x":3}]}}'
    )
