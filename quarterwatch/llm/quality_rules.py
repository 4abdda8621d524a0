"""Weakly supervised quality rules, using only built-in DataFrame functions.

Each rule votes good, votes bad or abstains. No labels are needed: expectation-maximisation estimates
each rule's class-conditional vote probabilities from rule agreement across the corpus. Documents are
then classified by their posterior probability of being good, so one noisy rule cannot reject them.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from quarterwatch.llm.corpus import text_or_empty, split_words
from quarterwatch.llm.steps import stored
from quarterwatch.session import repartition_small_input

BAD, ABSTAIN, GOOD = VOTES = (-1, 0, 1)
# The model is fitted on counts of distinct vote patterns, of which there can be up to 3 ** rules.
MAX_RULES = 12

# Prior pseudo-counts, equivalent to ten documents per class, assuming a rule usually votes for the true class.
_PRIOR_VOTES = {
    GOOD: {GOOD: 7.0, ABSTAIN: 2.5, BAD: 0.5},
    BAD: {GOOD: 3.0, ABSTAIN: 2.5, BAD: 4.5},
}
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates on the output of ``text_statistics``. The rule abstains if neither is true."""

    name: str
    bad_if: str
    good_if: str

    def vote(self) -> Column:
        return (
            when(expr(self.bad_if), BAD)
            .when(expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.03 * n_words"),
    QualityRule(
        "capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.2 * n_letters"
    ),
    QualityRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.87 * word_chars"
    ),
    QualityRule(
        "plain_words", "n_plain_words < 0.65 * n_words", "n_plain_words > 0.8 * n_words"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words > 0.6 * n_words",
        "n_repeat_words < 0.4 * n_words",
    ),
    QualityRule("stutter", "n_stutters > 0.2 * n_words", "n_stutters < 0.1 * n_words"),
    QualityRule(
        "repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.3 * n_lines"
    ),
    QualityRule(
        "word_length",
        "try_divide(word_chars, n_words) NOT BETWEEN 2 AND 14",
        "try_divide(word_chars, n_words) BETWEEN 3 AND 10",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's vote probabilities given the true class."""

    good_share: float
    vote_chances: Sequence[Mapping[int, Mapping[int, float]]]

    def accuracies(self) -> list[float]:
        """Return each rule's probability of voting correctly when it does not abstain."""
        priors = {GOOD: self.good_share, BAD: 1 - self.good_share}
        return [
            sum(prior * vote_probs[label][label] for label, prior in priors.items())
            / sum(
                prior * (1 - vote_probs[label][ABSTAIN])
                for label, prior in priors.items()
            )
            for vote_probs in self.vote_chances
        ]

    def posterior(self, votes: Sequence[int]) -> float:
        log_odds = self._prior_log_odds() + sum(
            self._evidence(index, vote) for index, vote in enumerate(votes)
        )
        return 1 / (1 + math.exp(-log_odds))

    def posterior_column(self, votes: Column) -> Column:
        """Return ``posterior`` as a column expression over each row's array of votes."""
        log_odds = lit(self._prior_log_odds())
        for rule_index in range(len(self.vote_chances)):
            log_odds += lit([self._evidence(rule_index, vote) for vote in VOTES])[
                votes[rule_index] - BAD
            ]
        return 1 / (1 + exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule_index: int, vote: int) -> float:
        return math.log(
            self.vote_chances[rule_index][GOOD][vote]
            / self.vote_chances[rule_index][BAD][vote]
        )


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> tuple[DataFrame, LabelModel]:
    """Return per-row statistics, ``votes``, ``quality_probability``, ``base_failed`` and ``kept``, plus the model.

    A text fails the base check if it has fewer than ``min_words`` words (including null and empty text)
    or more than ``max_repeat_percent`` of its words in repeated phrases. Other texts are kept if their
    probability is at least ``min_probability``. Every row is scored on its full text, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns no rows and the prior model.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"At most {MAX_RULES} rules can be weighed together")
    votes_df = stored(text_statistics(docs)).withColumn(
        "votes", array(*(rule.vote() for rule in rules))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in sorted(votes_df.groupBy("votes").count().collect())
    }
    model = fit_label_model(pattern_counts, len(rules))
    scored_df = votes_df.withColumns(
        {
            "quality_probability": model.posterior_column(col("votes")),
            "base_failed": expr(
                f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
            ),
        }
    )
    return (
        scored_df.withColumn(
            "kept",
            ~col("base_failed") & (col("quality_probability") >= min_probability),
        ),
        model,
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rule_count: int
) -> LabelModel:
    """Run expectation-maximisation on vote pattern counts, initially labelling patterns with no bad vote as good."""
    posteriors = {votes: float(BAD not in votes) for votes in pattern_counts}
    for _ in range(_MAX_ITERATIONS):
        model = _maximization_step(pattern_counts, posteriors, rule_count)
        prev_posteriors, posteriors = posteriors, {
            votes: model.posterior(votes) for votes in pattern_counts
        }
        if all(
            abs(posteriors[votes] - prev_posteriors[votes]) < _TOLERANCE
            for votes in pattern_counts
        ):
            break
    return model


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the quality rules, computed per row without a shuffle.

    ``n_repeat_words`` counts words in trigrams that occur more than once. ``n_lines`` counts non-blank
    lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_stutters`` counts words equal to
    either of the previous two. Plain words are alphabetic, with at most one trailing punctuation mark.
    """
    tokenized_df = repartition_small_input(
        docs.select("doc_id", text_or_empty().alias("text"))
    ).withColumns(
        {
            "words": split_words(col("text")),
            "lines": expr(r"filter(split(text, '\n'), line -> line RLIKE r'\S')"),
        }
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": "size(array_distinct(flatten(transform(repeats, start -> sequence(start, start + 2)))))",
        "n_lines": "size(lines)",
        "n_letters": r"length(regexp_replace(text, r'[^\p{L}\p{M}]+', ''))",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_plain_words": r"regexp_count(text, r'(?<!\S)\p{L}[\p{L}\p{M}\x27-]*+\p{P}?(?!\S)')",
        "n_stutters": "size(filter(words, (word, at) -> word = get(words, at - 1) OR word = get(words, at - 2)))",
    }
    count_columns = (
        expr(expression).cast("long").alias(name)
        for name, expression in count_exprs.items()
    )
    return _with_repeated_trigrams(tokenized_df).select("doc_id", *count_columns)


def _with_repeated_trigrams(df: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of word trigrams that occur more than once.

    Each trigram's hash and position are packed into one integer, which is cheap to sort. The few
    candidates with duplicate hashes are then sorted and compared by text to rule out collisions.
    """
    format_trigram = "words[{0}], words[{0} + 1], words[{0} + 2]".format
    start_sql = "int(entry & 4294967295L)"
    column_exprs = {
        "hashed": f"""IF(size(words) < 3, array(), sort_array(transform(
            sequence(0, size(words) - 3), at -> shiftleft(xxhash64({format_trigram("at")}), 32) | at)))""",
        "suspects": f"""sort_array(transform(
            filter(hashed, (entry, at) -> shiftright(entry ^ get(hashed, at - 1), 32) = 0
                                       OR shiftright(entry ^ get(hashed, at + 1), 32) = 0),
            entry -> named_struct('phrase', concat_ws(' ', {format_trigram(start_sql)}), 'start', {start_sql})))""",
        "repeats": """filter(suspects, (suspect, at) -> suspect.phrase = get(suspects, at - 1).phrase
                                                     OR suspect.phrase = get(suspects, at + 1).phrase).start""",
    }
    for name, expression in column_exprs.items():
        df = df.withColumn(name, expr(expression))
    return df


def _maximization_step(
    pattern_counts: Mapping[tuple[int, ...], int],
    posteriors: Mapping[tuple[int, ...], float],
    rule_count: int,
) -> LabelModel:
    """Estimate the model parameters given each vote pattern's posterior probability of being good."""
    vote_counts = [
        {label: dict(votes) for label, votes in _PRIOR_VOTES.items()}
        for _ in range(rule_count)
    ]
    totals = {label: sum(votes.values()) for label, votes in _PRIOR_VOTES.items()}
    for votes, count in pattern_counts.items():
        for label, weight in (
            (GOOD, count * posteriors[votes]),
            (BAD, count * (1 - posteriors[votes])),
        ):
            totals[label] += weight
            for counts, vote in zip(vote_counts, votes):
                counts[label][vote] += weight
    vote_probs = [
        {
            label: {vote: weight / totals[label] for vote, weight in votes.items()}
            for label, votes in counts.items()
        }
        for counts in vote_counts
    ]
    return LabelModel(totals[GOOD] / sum(totals.values()), vote_probs)
