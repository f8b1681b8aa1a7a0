"""Heuristic quality rules that short-circuit at a document's first failure.

Rules are profiled on a sample so that those with the most rejections per unit cost run first. The
order affects runtime and which rule is reported, but never which documents are kept.
"""

import copy
import logging
import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tillhouse.llm.columns import (
    make_elementwise_udf,
    sanitize_text,
    with_struct_fields,
)
from tillhouse.llm.measures import TextMetrics

log = logging.getLogger(__name__)

Rules = Mapping[str, Callable[[TextMetrics], bool]]

SAMPLE_ROWS = 2_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BULLETS = ("•", "‣", "◦", "▪", "- ", "* ")
ELLIPSES = ("...", "…")

# Each rule returns True if the text fails it. Most follow Rae et al., "Scaling Language Models"
# (2021), excluding the English-specific rules.
RULES: Rules = {
    "too_short": lambda m: m.n_words < MIN_WORDS,
    "repeated_passages": lambda m: 100 * m.n_repeat_words
    > MAX_REPEAT_PERCENT * m.n_words,
    "repeated_lines": lambda m: m.n_dup_lines > 0.3 * len(m.lines)
    and m.dup_line_char_share > 0.2,
    "repeated_word": lambda m: m.top_word_share > 0.3 or m.stutter_share > 0.3,
    "symbols": lambda m: m.per_word(m.n_symbols) > 0.1,
    "word_length": lambda m: not 2 <= m.per_word(m.word_chars) <= 12,
    "few_letters": lambda m: m.char_share(str.isalpha) < 0.5,
    "shouting": lambda m: m.char_share(str.isupper) > 0.4,
    "bullet_lines": lambda m: m.line_share(lambda line: line.startswith(BULLETS)) > 0.9,
    "ellipsis_lines": lambda m: m.line_share(lambda line: line.endswith(ELLIPSES))
    > 0.3,
}


def apply_rules(
    documents: DataFrame, rules: Rules = RULES, counts: Sequence[str] = ()
) -> DataFrame:
    """Add `kept` and `rejected_by` (the first of `rules` that the row's text fails, or null).

    `counts` names integer `TextMetrics` attributes to add to every row, even if no rule uses them.
    Null and empty texts have all-zero counts and fail as too short. No shuffle is required.
    """

    def evaluate_rules(text: str) -> tuple:
        metrics = TextMetrics(text)
        failed_rule = next(
            (name for name, rule in rules.items() if rule(metrics)), None
        )
        return (
            *(getattr(metrics, name) for name in counts),
            failed_rule is None,
            failed_rule,
        )

    fields = [
        *(f"{name} bigint" for name in counts),
        "kept boolean",
        "rejected_by string",
    ]
    return with_struct_fields(
        documents,
        make_elementwise_udf(evaluate_rules, ", ".join(fields))(sanitize_text("text")),
    )


def optimize_rule_order(
    documents: DataFrame,
    rules: Rules = RULES,
    counts: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> Rules:
    """Reorder `rules` to minimize evaluation cost on a sample of about `sample_rows` documents.

    The metrics in `counts` are always computed, so they don't count toward any rule's cost.
    """

    def profile_rules(text: str) -> tuple[list[str], list[float]]:
        precomputed = TextMetrics(text)
        for name in counts:
            getattr(precomputed, name)
        failed_rules, seconds = [], []
        for name, rule in rules.items():
            metrics = copy.copy(precomputed)
            start_time = time.thread_time()
            if rule(metrics):
                failed_rules.append(name)
            seconds.append(time.thread_time() - start_time)
        return failed_rules, seconds

    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    profile_struct = make_elementwise_udf(
        profile_rules, "failed array<string>, seconds array<double>"
    )(sanitize_text("text"))
    profiles = with_struct_fields(
        documents.select("text").sample(fraction, seed=0), profile_struct
    )
    total_seconds = array(
        *(F.sum(col("seconds")[index]) for index in range(len(rules)))
    )
    outcomes = profiles.groupBy("failed").agg(F.count("*"), total_seconds).collect()
    costs = {
        name: sum(row[2][index] for row in outcomes) for index, name in enumerate(rules)
    }
    order = find_cheapest_order(
        costs, {frozenset(failed): count for failed, count, _ in outcomes}
    )
    log.info("rule order: %s", ", ".join(order))
    return {name: rules[name] for name in order}


def find_cheapest_order(
    costs: Mapping[str, float], failures: Mapping[frozenset[str], int]
) -> list[str]:
    """Order rules greedily by rejections per cost, counting only documents that pass earlier rules.

    `failures` maps each set of failed rules to its document count. Ties go to the cheaper rule.
    """
    order = []
    remaining = sorted(costs, key=costs.get)

    def rejections_per_cost(name: str) -> float:
        not_rejected = (failed for failed in failures if failed.isdisjoint(order))
        return sum(failures[failed] for failed in not_rejected if name in failed) / (
            costs[name] or 1e-9
        )

    while remaining:
        order.append(max(remaining, key=rejections_per_cost))
        remaining.remove(order[-1])
    return order
