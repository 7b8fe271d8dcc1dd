"""Aggregate condition matches into hits: one row per query and document, with its ``score``.

Each way of combining clauses is a single shard-local aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from shelfscan.functions.relevance import meets_min_score
from shelfscan.operators.index import ShardedIndex

# Up to this many clauses, use one sum aggregate per clause, which is faster than collecting a list.
MAX_CLAUSE_COLUMNS = 40

# Groups are ordered after their members. Each appends its score to the list, or null if it does not match.
ROOT_SCORE_SQL = """
    aggregate(groups, slice(scores, 1, clause_count), (known, g) -> array_append(known,
        CASE WHEN forall(g.required, member -> known[member] IS NOT NULL)
              AND forall(g.excluded, member -> known[member] IS NULL)
              AND size(filter(g.optional, member -> known[member] IS NOT NULL)) >= g.optional_needed
        THEN g.boost * CASE g.scoring
            WHEN 'sum' THEN aggregate(g.scoring_members, 0D, (total, member) -> total + coalesce(known[member], 0))
            WHEN 'best' THEN aggregate(g.scoring_members,
                aggregate(g.scoring_members, 0D, (best, member) -> greatest(best, known[member])) * (1 - g.tie_breaker),
                (total, member) -> total + g.tie_breaker * coalesce(known[member], 0))
            ELSE 1 END
        END), known -> slice(known, -1, 1))"""

# A flat query is a single group in which every matching clause contributes to the hit's score.
IS_FLAT_SQL = """size(groups) = 1 AND size(clauses) <= 64 AND groups[0].scoring = 'sum'
    AND size(array_except(groups[0].required, groups[0].scoring_members)) = 0"""

# The root group of a flat query, with each member list encoded as a bitmask.
FLAT_ROOT_SQL = "struct(groups[0].boost AS boost, groups[0].optional_needed AS optional_needed, {})".format(
    ", ".join(
        f"aggregate(groups[0].{members}, 0L, (known, member) -> known | shiftleft(1L, member)) AS {members}"
        for members in ("required", "excluded", "optional")
    )
)
FLAT_MATCH_SQL = """(bits & root.required) = root.required AND (bits & root.excluded) = 0
    AND bit_count(bits & root.optional) >= root.optional_needed"""


def find_disjunctive_hits(index: ShardedIndex) -> DataFrame:
    """Return documents that match any query condition, summing the scores of the matching conditions."""
    return index.matches().groupBy(*index.hit_keys).agg(expr("sum(score) AS score"))


def find_best_clause_hits(index: ShardedIndex) -> DataFrame:
    """Return documents that match any clause, scored by their highest-scoring clause."""
    return _clause_scores(index).selectExpr(
        *index.hit_keys, "array_max(scores) AS score"
    )


def find_boolean_hits(index: ShardedIndex) -> DataFrame:
    """Return documents that match every must and filter clause and no must_not clause.

    If no clause is required, at least one should clause must match. A document can match a clause through
    several conditions, so required clauses are tracked in a bitmask to avoid double counting.
    """
    matches = (
        index.matches()
        if index.scored
        else index.matches().filter("occur != 'should' OR required = 0")
    )
    matched_count_sql = " + ".join(
        f"bit_count(bit_or(if(occur IN ('must', 'filter') AND clause div 64 = {mask_idx}, shiftleft(1L, clause % 64), 0)))"
        for mask_idx in range(index.batch.needs.clauses // 64 + 1)
    )
    candidates = matches.groupBy(*index.hit_keys).agg(
        expr(
            f"{matched_count_sql} = max(required) AND NOT bool_or(occur = 'must_not') AS holds"
        ),
        expr("sum(if(occur IN ('must', 'should'), score, 0)) AS score"),
    )
    return candidates.filter("holds").drop("holds")


def find_nested_hits(index: ShardedIndex) -> DataFrame:
    """Return documents that match an arbitrarily nested tree of ``groups``, as built by ``plans.trees``."""
    candidates = _with_flat_score(index, _clause_scores(index))
    score_sql = (
        f"explode(if(groups IS NULL, array(flat_score), {ROOT_SCORE_SQL})) AS score"
    )
    scored = candidates.selectExpr(*index.hit_keys, "min_score", score_sql)
    return scored.filter(
        isnotnull("score") & meets_min_score("score", col("min_score"))
    ).drop("min_score")


def _with_flat_score(index: ShardedIndex, candidates: DataFrame) -> DataFrame:
    """Add the query's ``min_score`` and either its ``groups`` or a final ``flat_score`` to ``_clause_scores`` rows.

    Most queries are a single group that sums its clauses. Bitwise operations evaluate those without a tree traversal.
    """
    query_exprs = (
        "size(clauses) AS clause_count",
        "element_at(groups, -1).min_score AS min_score",
        f"if({IS_FLAT_SQL}, NULL, groups) AS groups",
        f"if({IS_FLAT_SQL}, {FLAT_ROOT_SQL}, NULL) AS root",
    )
    enriched = index.with_query(candidates, *map(expr, query_exprs))
    return enriched.withColumn(
        "flat_score", expr(f"if({FLAT_MATCH_SQL}, root.boost * summed, NULL)")
    )


def _clause_scores(index: ShardedIndex) -> DataFrame:
    """Return documents that match any clause, with ``scores`` indexed by clause (null for unmatched clauses).

    ``summed`` is the total score. For queries of up to 64 clauses, ``bits`` is a bitmask of the matched clauses.
    """
    summary_aggs = expr("sum(score) AS summed"), expr(
        "bit_or(shiftleft(1L, clause)) AS bits"
    )
    matches = index.matches()
    num_clauses = max(index.batch.needs.clauses, 1)
    if num_clauses <= MAX_CLAUSE_COLUMNS:
        sums_sql = ", ".join(
            f"sum(score) FILTER (WHERE clause = {clause_idx})"
            for clause_idx in range(num_clauses)
        )
        return matches.groupBy(*index.hit_keys).agg(
            expr(f"array({sums_sql}) AS scores"), *summary_aggs
        )
    per_clause = matches.groupBy(*index.hit_keys, "clause").agg(
        expr("sum(score) AS score")
    )
    score_map = expr("map_from_entries(collect_list((clause, score))) AS met")
    per_hit = per_clause.groupBy(*index.hit_keys).agg(score_map, *summary_aggs)
    with_clause_count = index.with_query(per_hit, expr("size(clauses) AS clause_count"))
    scores_sql = "transform(sequence(0, clause_count), at -> met[at]) AS scores"
    return with_clause_count.selectExpr(*index.hit_keys, scores_sql, "summed", "bits")
