"""Candidate verification and removal of duplicate lines from documents."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from ledgerline.functions.expressions import let
from ledgerline.llm.dedup.lines import sql_filters
from ledgerline.llm.dedup.lines.match import LINE_KEYS, TOKENS, LineMatch
from ledgerline.llm.dedup.lines.partners import self_semi_join
from ledgerline.llm.support.documents import deduplicate_by_id, wrap_rows_in_struct
from ledgerline.llm.support.tables import Workspace, materialize
from ledgerline.partitioning.lookup import join_lookup


class CandidateFilters(Protocol):
    """Candidate generation interface, implemented by ``sql_filters`` and ``arrow_filters``."""

    def sketches(
        self, texts: DataFrame, match: LineMatch, workspace: Workspace
    ) -> DataFrame:
        """Return a row per eligible line with its ``digest`` and the columns ``suspects`` needs."""

    def suspects(self, line_sketches: DataFrame, match: LineMatch) -> DataFrame:
        """Return ``token`` and line key rows, such that any two matching lines share a token."""


def find_duplicate_lines(
    docs: DataFrame,
    match: LineMatch = LineMatch(),
    filters: CandidateFilters = sql_filters,
) -> DataFrame:
    """Return ``doc_id`` and ``removed``, the zero-based numbers of lines matching an earlier line.

    Lines are split on line feeds and ordered by document id, then line number. The earlier line may
    be in the same document, and may itself be removed. Blank lines, null texts and rows with a null
    id never match. Rows that share an id are deduplicated to the one with the greatest text.
    """
    texts = deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    ).dropna()
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(filters.sketches(texts, match, workspace))
        exact_duplicates, distinct_sketches = _split_exact_duplicates(
            sketches, workspace
        )
        candidates = workspace.store(filters.suspects(distinct_sketches, match))
        near_duplicates = _verify_candidates(
            texts, _assign_candidate_groups(candidates, workspace), match, workspace
        )
        return materialize(
            exact_duplicates.unionByName(near_duplicates)
            .groupBy("doc_id")
            .agg(sort_array(collect_set("line_no")).alias("removed"))
        )


def remove_lines(
    docs: DataFrame, duplicate_lines: DataFrame, keep_emptied: bool = False
) -> DataFrame:
    """Remove the lines found by ``find_duplicate_lines`` from ``text``, preserving all columns.

    Documents left with no tokens by the removal are dropped unless ``keep_emptied`` is set.
    """
    cleaned = _with_cleaned_text(docs, duplicate_lines)
    if not keep_emptied:
        cleaned = cleaned.where(r"removed IS NULL OR remainder RLIKE '\\S'")
    rows = cleaned.select(col("row").withField("text", col("remainder")).alias("row"))
    return rows.select("row.*")


def line_removal_report(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text``, ``n_removed`` and ``removed_lines`` for each row."""
    return _with_cleaned_text(
        docs.select("doc_id", "text"), duplicate_lines
    ).selectExpr(
        "doc_id",
        "remainder AS text",
        "nvl2(removed, bigint(size(removed)), 0) AS n_removed",
        "coalesce(removed, array()) AS removed_lines",
    )


def _with_cleaned_text(docs: DataFrame, duplicate_lines: DataFrame) -> DataFrame:
    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    cleaned_text = let(
        "lines", r"split(row.text, '\n')", rf"array_join({retained_lines}, '\n')"
    )
    remainder = (
        f"explode(array(if(removed IS NULL, row.text, {cleaned_text}))) AS remainder"
    )
    return join_lookup(
        wrap_rows_in_struct(docs), duplicate_lines, ["doc_id"], "left"
    ).selectExpr("*", remainder)


def _split_exact_duplicates(
    sketches: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of exact duplicate lines, and the sketches of all first occurrences."""
    first_occurrences = (
        sketches.groupBy("digest")
        .agg(F.min(struct(*LINE_KEYS)).alias("first"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined = join_lookup(
        sketches, workspace.store(first_occurrences), ["digest"], "left"
    )
    is_duplicate = coalesce(struct(*LINE_KEYS) > col("first"), lit(False))
    return joined.where(is_duplicate).select(*LINE_KEYS), joined.where(
        ~is_duplicate
    ).drop("first")


def _assign_candidate_groups(candidates: DataFrame, workspace: Workspace) -> DataFrame:
    """Collect each document's candidate lines with their comparison group ids (``circle``).

    A token's group id is the hash of its earliest candidate's line key. Lines that share a token
    therefore share a group, and lines that share many tokens are usually compared only once.
    """
    token_groups = candidates.groupBy("token").agg(
        xxhash64(F.min(struct(*LINE_KEYS))).alias("circle")
    )
    return workspace.store(
        join_lookup(candidates, workspace.store(token_groups), ["token"], "inner")
        .groupBy("doc_id")
        .agg(collect_set(struct("line_no", "circle")).alias("wanted"))
    )


def _verify_candidates(
    texts: DataFrame, groups: DataFrame, match: LineMatch, workspace: Workspace
) -> DataFrame:
    """Return the candidates whose Jaccard similarity to an earlier line meets the threshold."""
    candidate_lines = workspace.store(
        join_lookup(texts, groups, ["doc_id"], "inner")
        .selectExpr("doc_id", "wanted", r"split(text, '\n') AS lines")
        .selectExpr("doc_id", "lines", "inline(wanted)")
        .selectExpr(*LINE_KEYS, "circle", "lines[line_no] AS line")
    )
    tokens = f"array_distinct(transform({TOKENS}, token -> xxhash64(token))) AS tokens"
    size_sum = expr("bigint(size(a.tokens) + size(b.tokens))")
    matches_earlier = (
        expr("b.doc_id < a.doc_id OR b.doc_id = a.doc_id AND b.line_no < a.line_no")
        & match.enough_shared(
            expr("bigint(least(size(a.tokens), size(b.tokens)))"), size_sum
        )
        & match.enough_shared(
            expr("bigint(size(array_intersect(a.tokens, b.tokens)))"), size_sum
        )
    )
    token_sets = candidate_lines.selectExpr(*LINE_KEYS, "circle", tokens)
    return self_semi_join(token_sets, "circle", LINE_KEYS, matches_earlier).select(
        *LINE_KEYS
    )
