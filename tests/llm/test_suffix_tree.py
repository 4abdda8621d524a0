import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from quarterwatch.llm import suffix_tree
from quarterwatch.llm.queries import language_model_scores
from quarterwatch.llm.steps import stored
from quarterwatch.llm.suffix_tree import SuffixTreeConfig, score_with_suffix_tree
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    make_documents_df,
    sort_rows,
    is_held_out,
    lower_words,
    make_document_rows,
    generate_text,
)
from tests.rows import get_physical_plan, collect_sorted_tuples

END = None


class ReferenceSuffixTree:
    """In-memory reference implementation of the suffix tree language model."""

    def __init__(self, texts, config=SuffixTreeConfig()):
        self.settings = config
        self.after = defaultdict(Counter)
        for tokens in ([*lower_words(text), END] for text in texts):
            for i, token in enumerate(tokens):
                for depth in range(min(i, config.max_depth) + 1):
                    self.after[tuple(tokens[i - depth : i])][token] += 1
        self.totals = Counter(
            {context: counts.total() for context, counts in self.after.items()}
        )
        frequent = (
            context
            for context, total in self.totals.items()
            if context and total >= config.min_count
        )
        self.retained = {
            context
            for context in frequent
            if self.divergence(context) >= config.min_divergence
        }

    def divergence(self, context) -> float:
        def leave_one_out_prob(node, token) -> float:
            return (self.after[node][token] - 1) / (self.totals[node] - 1)

        repeated = ((token, n) for token, n in self.after[context].items() if n > 1)
        gain = sum(
            n
            * math.log(
                leave_one_out_prob(context, token)
                / leave_one_out_prob(context[1:], token)
            )
            for token, n in repeated
        )
        return gain / self.totals[context]

    def chance(self, context, token) -> float:
        counts = self.after[context]
        total = self.totals[context]
        discount = self.settings.discount
        if not context:
            return (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
        backoff_prob = self.chance(context[1:], token)
        if context not in self.retained:
            return backoff_prob
        return (
            max(counts[token] - discount, 0) + discount * len(counts) * backoff_prob
        ) / total

    def row(self, text) -> tuple:
        """Return (n_tokens, n_known, train_tokens, base_score, score) for the text."""
        tokens = [*lower_words(text), END]
        contexts = (
            tuple(tokens[max(i - self.settings.max_depth, 0) : i])
            for i in range(len(tokens))
        )
        return (
            len(tokens),
            sum(token in self.after[()] for token in tokens),
            self.totals[()],
            sum(math.log10(self.chance((), token)) for token in tokens),
            sum(
                math.log10(self.chance(context, token))
                for context, token in zip(contexts, tokens)
            ),
        )


def assert_scores_match_reference(
    scores_df, rows, in_holdout, config=SuffixTreeConfig()
):
    tree = ReferenceSuffixTree(
        [text for doc_id, text, _ in rows if not in_holdout(doc_id)], config
    )
    expected = sort_rows(
        (doc_id, in_holdout(doc_id), *tree.row(text)) for doc_id, text, _ in rows
    )
    expected_approx = [
        (*row[:5], *(pytest.approx(score, rel=1e-9) for score in row[5:]))
        for row in expected
    ]
    assert collect_sorted_tuples(scores_df.drop("mean_depth")) == expected_approx


def test_corpus_scores_match_reference(spark, corpus_dir, corpus):
    scores_df = language_model_scores(spark, corpus_dir)
    assert_scores_match_reference(
        scores_df, corpus, lambda doc_id: is_held_out(doc_id, 10)
    )
    assert (
        scores_df.filter("held_out AND doc_id BETWEEN 0 AND 199")
        .selectExpr("sum(score - base_score)")
        .first()[0]
        > 0
    )


def test_handles_small_blocks_and_null_and_duplicate_ids(spark):
    rows = [
        (doc_id, generate_text(doc_id % 25, 50, vocabulary=8), "a")
        for doc_id in range(10, 70)
    ] + EDGE_CASE_IDS
    config = SuffixTreeConfig(max_depth=2, min_count=3)
    scores_df = score_with_suffix_tree(
        make_documents_df(spark, rows), expr("doc_id % 4 = 0"), config, block_bytes=1000
    )
    assert_scores_match_reference(
        scores_df, rows, lambda doc_id: doc_id is None or doc_id % 4 == 0, config
    )


def test_probabilities_sum_to_one_for_every_context():
    tree = ReferenceSuffixTree(
        [generate_text(seed % 5, 200, vocabulary=8) for seed in range(10)]
    )
    assert {len(context) for context in tree.retained} == {1, 2, 3}
    for context in tree.retained:
        assert sum(
            tree.chance(context, token) for token in [*tree.after[()], "unknown"]
        ) == pytest.approx(1)


def test_longer_context_is_retained_only_when_informative(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        suffix_tree,
        "stored",
        lambda df, *args: plans.append(get_physical_plan(df)) or stored(df, *args),
    )
    texts = ["a x b", "c x d", "e y f", "g y f"] * 10 + ["a x b", "a x d", "e y f"]
    scores_df = score_with_suffix_tree(
        make_documents_df(spark, make_document_rows(texts)), expr("doc_id >= 40")
    )
    seen, unseen, short_context = (
        scores_df.filter("held_out").orderBy("doc_id").collect()
    )
    assert seen.base_score == unseen.base_score and seen.score > unseen.score + 1
    assert (seen.mean_depth, short_context.mean_depth) == (
        (0 + 1 + 2 + 1) / 4,
        (0 + 1 + 1 + 1) / 4,
    )
    # Lookup results are co-partitioned with their blocks, so scoring needs no shuffle.
    assert "CoGroup" in plans[-1] and "Exchange" not in plans[-1]


@pytest.mark.parametrize("rows", [[], EDGE_CASE_IDS])
def test_scores_are_zero_without_training_rows(spark, rows):
    scores_df = score_with_suffix_tree(
        make_documents_df(spark, rows), lit(True), SuffixTreeConfig(max_depth=1)
    )
    assert collect_sorted_tuples(
        scores_df, "n_known", "train_tokens", "base_score", "score"
    ) == [(0, 0, 0.0, 0.0)] * len(rows)
