"""Unsupervised text quality filtering using rule-based voting.

Each rule votes good, votes bad or abstains. Expectation-maximisation (EM) uses agreement between
rules to estimate each rule's accuracy on good and bad texts (Dawid and Skene, 1979). Texts are then
filtered by their probability of being good, so a single weak negative vote does not reject one.

All text processing uses SQL expressions. The model needs only the frequency of each vote pattern,
which is at most 3 ** len(rules) counts regardless of corpus size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from screentide.functions.expressions import named, quoted
from screentide.llm.text import WORD_PATTERN
from screentide.workspace import materialize

REPEAT_WINDOW = 5

# Texts that are too short or too repetitive are rejected regardless of the rule votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


class Rule(NamedTuple):
    """A rule that tests `measure` against `good` and `bad`, abstaining if neither matches."""

    name: str
    measure: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        """SQL for the vote: 1 (good), -1 (bad) or 0 (abstain). A null measure abstains."""
        value = f"({self.measure})"
        return f"CASE WHEN {value} {self.bad} THEN -1 WHEN {value} {self.good} THEN 1 ELSE 0 END"


RULES = (
    Rule("length", "n_words", ">= 50", "< 15"),
    Rule(
        "word_length",
        "try_divide(word_chars, n_words)",
        "BETWEEN 4 AND 8",
        "NOT BETWEEN 3 AND 10",
    ),
    Rule("symbols", "try_divide(n_symbols, n_words)", "< 0.03", "> 0.1"),
    Rule("letters", "try_divide(n_other_chars, word_chars)", "< 0.1", "> 0.2"),
    Rule(
        "lettered_words", "try_divide(n_unlettered_words, n_words)", "< 0.05", "> 0.2"
    ),
    Rule("capitals", "try_divide(n_capitals, word_chars)", "< 0.1", "> 0.3"),
    Rule("sentences", "try_divide(n_sentences, n_words)", "> 0.025", "< 0.01"),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", "< 0.1", "> 0.3"),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", "< 0.05", "> 0.2"),
)

Votes = tuple[int, ...]


@dataclass(frozen=True)
class VoteModel:
    """The prior probability of good text, and each rule's accuracy on good and bad texts."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    @classmethod
    def expected(cls, rule_count: int) -> "VoteModel":
        """Return the prior: negative votes are reliable, but each rule detects only one defect."""
        return cls(0.8, (0.98,) * rule_count, (0.4,) * rule_count)

    @property
    def prior_log_odds(self) -> float:
        """The log odds that a text is good before any votes are counted."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return a mapping from vote to log-likelihood ratio for each rule."""
        return [
            {
                1: math.log(on_good / (1 - on_bad)),
                0: 0.0,
                -1: math.log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.right_on_good, self.right_on_bad)
        ]


def _let_binding_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `value` once and binds it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_word_count_sql() -> str:
    """Build SQL to count `words` in repeated n-grams. A hash check short-circuits most texts."""
    ngram = ", ".join(f"words[place + {offset}]" for offset in range(REPEAT_WINDOW))
    positions = f"sequence(0, size(words) - {REPEAT_WINDOW})"
    hashes = f"array_distinct(transform({positions}, place -> xxhash64({ngram})))"
    entry = f"named_struct('wording', concat_ws(' ', {ngram}), 'place', place)"
    is_duplicate = "entry.wording IN (get(entries, nth - 1).wording, get(entries, nth + 1).wording)"
    gap = "start - get(starts, nth - 1)"
    added_coverage = f"transform(starts, (start, nth) -> least({REPEAT_WINDOW}, {gap}))"
    covered_count = _let_binding_sql(
        "entries",
        f"sort_array(transform({positions}, place -> {entry}))",
        _let_binding_sql(
            "starts",
            f"sort_array(filter(entries, (entry, nth) -> {is_duplicate}).place)",
            f"aggregate({added_coverage}, 0, (total, more) -> total + more)",
        ),
    )
    return f"""CASE
        WHEN size(words) <= {REPEAT_WINDOW} THEN 0
        WHEN size({hashes}) = size(words) - {REPEAT_WINDOW - 1} THEN 0
        ELSE {covered_count} END"""


def compute_signals(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each document's ID and quality signal counts. All counts are zero for null text."""
    signals = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_sql(),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_other_chars": r"regexp_count(text, r'[^\p{IsAlphabetic}\s]')",
        "n_unlettered_words": r"regexp_count(' ' || text, r'\s[^\p{L}\s]++(?!\S)')",
        "n_sentences": r"regexp_count(text, r'[.?!。](?<![.?!].)(?![\p{Alnum}.?!])')",
    }
    fields = ", ".join(
        f"'{name}', bigint({count_sql})" for name, count_sql in signals.items()
    )
    signals_sql = _let_binding_sql(
        "words",
        f"regexp_extract_all(text, r'{WORD_PATTERN}', 0)",
        _let_binding_sql(
            "lines",
            rf"filter(split(text, '\n'), line -> line RLIKE r'{WORD_PATTERN}')",
            f"named_struct({fields})",
        ),
    )
    texts = documents.selectExpr(
        f"{quoted(id_column)} AS id", f"coalesce({quoted(text_column)}, '') AS text"
    )
    return texts.selectExpr(
        f"id AS {quoted(id_column)}", f"inline(array({signals_sql}))"
    )


def _run_em_step(
    model: VoteModel, pattern_counts: Mapping[Votes, int], pseudocount: float
) -> VoteModel:
    """Run one expectation-maximisation iteration and return the updated model."""
    evidence = model.evidence()
    prior = VoteModel.expected(len(evidence))
    good_counts, bad_counts = {}, {}
    for votes, text_count in pattern_counts.items():
        log_odds = model.prior_log_odds + sum(
            rule[vote] for rule, vote in zip(evidence, votes)
        )
        good_counts[votes] = text_count * (1 + math.tanh(log_odds / 2)) / 2
        bad_counts[votes] = text_count - good_counts[votes]

    def smooth_rate(successes: float, trials: float, prior_rate: float) -> float:
        return (successes + pseudocount * prior_rate) / (trials + pseudocount)

    def estimate_accuracies(
        counts: dict[Votes, float], correct_vote: int, priors: Sequence[float]
    ):
        return tuple(
            smooth_rate(
                sum(
                    count
                    for votes, count in counts.items()
                    if votes[rule_index] == correct_vote
                ),
                sum(count for votes, count in counts.items() if votes[rule_index] != 0),
                prior_rate,
            )
            for rule_index, prior_rate in enumerate(priors)
        )

    return VoteModel(
        smooth_rate(
            sum(good_counts.values()), sum(pattern_counts.values()), prior.good_share
        ),
        estimate_accuracies(good_counts, 1, prior.right_on_good),
        estimate_accuracies(bad_counts, -1, prior.right_on_bad),
    )


def fit_vote_model(
    signals: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    prior_weight: float = 0.01,
    tolerance: float = 1e-7,
    max_iterations: int = 500,
) -> VoteModel:
    """Estimate the rules' accuracies from their votes on all rows of `signals`.

    `VoteModel.expected` is both the initial model and the prior. Its pseudocount is ten plus
    `prior_weight` times the corpus size, so a corpus with no bad texts is not forced into two
    classes.
    """
    vote_counts = signals.groupBy(
        *named(**{rule.name: rule.vote for rule in rules})
    ).count()
    pattern_counts = {
        tuple(votes): count for *votes, count in sorted(vote_counts.collect())
    }
    pseudocount = 10 + prior_weight * sum(pattern_counts.values())
    model = VoteModel.expected(len(rules))
    for _ in range(max_iterations):
        previous, model = model, _run_em_step(model, pattern_counts, pseudocount)
        rates = (
            (m.good_share, *m.right_on_good, *m.right_on_bad) for m in (previous, model)
        )
        if math.dist(*rates) < tolerance:
            break
    return model


def with_verdict(
    signals: DataFrame,
    model: VoteModel,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
) -> DataFrame:
    """Add `base_failed`, `kept`, `quality_probability` and `objections` (rules that voted bad)."""
    terms = [
        f"CASE {rule.vote} WHEN 1 THEN {weights[1]!r}D WHEN -1 THEN {weights[-1]!r}D ELSE 0D END"
        for rule, weights in zip(rules, model.evidence(), strict=True)
    ]
    probability = f"1 / (1 + exp(-({model.prior_log_odds!r}D + {' + '.join(terms)})))"
    failed_rules = ", ".join(
        f"if({rule.vote} < 0, '{rule.name}', NULL)" for rule in rules
    )
    return signals.selectExpr(
        "*",
        f"{BASE_FAILURE} AS base_failed",
        f"NOT ({BASE_FAILURE}) AND {probability} >= {threshold} AS kept",
        f"{probability} AS quality_probability",
        f"concat_ws(',', {failed_rules}) AS objections",
    )


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Fit a vote model to the corpus and return each document's ID, signals and prediction.

    Each text is read once, in full. Null or empty text has no words and fails the base check.
    Null IDs are passed through. Duplicate rows are preserved, and each counts towards the fit.
    """
    signals = materialize(compute_signals(documents, id_column, text_column))
    return with_verdict(signals, fit_vote_model(signals, rules), rules, threshold)
