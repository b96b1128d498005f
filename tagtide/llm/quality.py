"""Document quality scoring with weak supervision (based on Dawid and Skene, 1979, and Ratner et al., 2016).

Each rule is a labeling function that votes good, votes bad or abstains. Expectation-maximisation estimates each
rule's accuracy on good and bad documents from the agreement between rules, without labels. A document's score
is its posterior probability of being good, so no rule acts as a hard filter.

Texts are scanned once, using column expressions. The model is fitted on document counts per vote pattern,
of which there are at most ``3 ** n_rules``.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    get,
    least,
    length,
    lit,
    right,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtide.llm.expressions import (
    bind,
    count_matches,
    text_or_empty,
    total,
    split_words,
)
from tagtide.sources.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

# Priors that initialise EM and regularise it on small corpora: most documents are good, a good one rarely
# fails a rule, and a bad one fails only some. Each prior has a pseudo-count of _PRIOR_WEIGHT documents.
_GOOD_SHARE = 0.8
_RIGHT_ON_GOOD = 0.98
_RIGHT_ON_BAD = 0.4
_PRIOR_WEIGHT = 10
_MAX_STEPS, _TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class Rule:
    """Two SQL predicates on the columns of ``compute_text_stats``. The rule abstains if neither is true."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("length", "n_words >= 100", "n_words < 20"),
    Rule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 10 * n_words",
        "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    ),
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule(
        "letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.12 * word_chars",
    ),
    Rule("capitals", "n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    Rule(
        "stray_marks",
        "n_stray_marks < 0.03 * n_words",
        "n_stray_marks > 0.15 * n_words",
    ),
    Rule(
        "line_ends", "n_closed_lines > 0.7 * n_lines", "n_closed_lines < 0.3 * n_lines"
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.15 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words > 6 * sqrt(n_words)",
        "n_distinct_words < 3 * sqrt(n_words)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when voting on good and bad documents."""

    good_share: float
    right_on_good: tuple[float, ...]
    right_on_bad: tuple[float, ...]

    def prior(self) -> float:
        """Return the prior log odds that a document is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio of each possible vote, per rule."""
        return [
            {
                GOOD: math.log(sensitivity / (1 - specificity)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - sensitivity) / specificity),
            }
            for sensitivity, specificity in zip(self.right_on_good, self.right_on_bad)
        ]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its ``votes`` array."""
        log_odds = lit(self.prior())
        for i, weights in enumerate(self.evidence()):
            log_odds += array(*(lit(weights[vote]) for vote in (BAD, ABSTAIN, GOOD)))[
                votes[i] - BAD
            ]
        return 1 / (1 + exp(-log_odds))


def assess_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id``, ``compute_text_stats`` counts, rule ``votes`` and posterior ``quality``.

    Null text is treated as empty. Rows with a null or duplicate ``doc_id`` are scored and counted like any
    other. Empty input gives an empty result, and other columns are ignored.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"the vote patterns of more than {MAX_RULES} rules may not fit in memory"
        )
    text_stats = materialize(compute_text_stats(docs), "text-counts")
    with_votes = text_stats.withColumn("votes", array(*(rule.vote() for rule in rules)))
    pattern_counts = {
        tuple(votes): n for votes, n in with_votes.groupBy("votes").count().collect()
    }
    return with_votes.withColumn(
        "quality", fit_label_model(pattern_counts, len(rules)).posterior(col("votes"))
    )


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit a label model by expectation-maximisation on the document count of each vote pattern."""

    def smooth_ratio(numerator: float, denominator: float, prior: float) -> float:
        return (numerator + _PRIOR_WEIGHT * prior) / (denominator + _PRIOR_WEIGHT)

    def estimate_accuracies(
        expected_counts: Mapping[tuple[int, ...], float], label: int, prior: float
    ) -> tuple:
        return tuple(
            smooth_ratio(
                math.fsum(
                    n for votes, n in expected_counts.items() if votes[i] == label
                ),
                math.fsum(
                    n for votes, n in expected_counts.items() if votes[i] != ABSTAIN
                ),
                prior,
            )
            for i in range(n_rules)
        )

    model = LabelModel(
        _GOOD_SHARE, (_RIGHT_ON_GOOD,) * n_rules, (_RIGHT_ON_BAD,) * n_rules
    )
    for _ in range(_MAX_STEPS):
        prior_log_odds, evidence = model.prior(), model.evidence()
        good_counts = {
            votes: n
            / (
                1
                + math.exp(
                    -prior_log_odds
                    - sum(weights[vote] for weights, vote in zip(evidence, votes))
                )
            )
            for votes, n in pattern_counts.items()
        }
        bad_counts = {
            votes: n - good_counts[votes] for votes, n in pattern_counts.items()
        }
        prev_accuracies = model.right_on_good + model.right_on_bad
        model = LabelModel(
            smooth_ratio(
                math.fsum(good_counts.values()),
                sum(pattern_counts.values()),
                _GOOD_SHARE,
            ),
            estimate_accuracies(good_counts, GOOD, _RIGHT_ON_GOOD),
            estimate_accuracies(bad_counts, BAD, _RIGHT_ON_BAD),
        )
        if (
            math.dist(prev_accuracies, model.right_on_good + model.right_on_bad)
            < _TOLERANCE
        ):
            break
    return model


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the statistics used by the rules, each computed over the full text.

    Lines are split on line feeds, and blank lines are ignored. ``n_dup_lines`` counts duplicates of an earlier
    line, and ``n_closed_lines`` counts lines with terminal punctuation. ``n_stray_marks`` counts repeated or
    isolated punctuation. ``n_repeat_words`` counts words in a trigram that occurs more than once in the text.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_matches(text, "[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(words),
        "n_distinct_words": size(array_distinct(words)),
        "n_non_letters": count_matches(text, r"[^\p{IsAlphabetic}\s]"),
        "n_capitals": count_matches(text, r"\p{Lu}"),
        "n_stray_marks": count_matches(text, r"(\p{Punct})(?:\1++|(?<!\S.)(?!\S))"),
        "n_lines": size(lines),
        "n_closed_lines": size(F.filter(lines, _has_terminal_punctuation)),
    }
    split_cols = {
        "words": split_words(text),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
    }
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .withColumns(split_cols)
        .select(
            "doc_id",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _has_terminal_punctuation(line: Column) -> Column:
    return right(line, lit(4)).rlike(r"""[.!?…。]["'”»)]?\s*$""")


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams, sorting the trigrams to make duplicates adjacent.

    Trigrams are first sorted as packed longs, with the hash in the high bits and the start index in the low
    bits. Only those that share a hash are then sorted as strings.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_trigram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(start)), 32).bitwiseOR(start)

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, i: least(start - get(starts, i - 1), lit(3))
            )
        )

    packed_trigrams = transform(sequence(lit(0), size(words) - 3), pack_trigram)
    candidates = _find_duplicates_by_key(
        packed_trigrams, lambda packed: shiftright(packed, 32)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, unpack_trigram), lambda candidate: candidate.phrase
    )
    return when(
        size(words) > 3, bind(sort_array(duplicates["start"]), count_covered_words)
    ).otherwise(0)


def _find_duplicates_by_key(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the ``entries`` whose ``key`` occurs more than once. The key must be a prefix of their sort order."""

    def keep_duplicates(ordered: Column, keys: Column) -> Column:
        return F.filter(
            ordered,
            lambda _, i: (keys[i] == get(keys, i + 1)) | (keys[i] == get(keys, i - 1)),
        )

    return bind(
        sort_array(entries),
        lambda ordered: bind(
            transform(ordered, key), partial(keep_duplicates, ordered)
        ),
    )
