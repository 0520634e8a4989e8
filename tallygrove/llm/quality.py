"""Quality rules, applied as a cascade that short-circuits at the first rule to reject a document.

Rule order affects the runtime but not which documents are kept. Each rule is therefore profiled on
a sample, and the rules are ordered by documents rejected per unit of cost (Babu et al., "Adaptive
ordering of pipelined stream filters", SIGMOD 2004). No Python runs on executors.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    flatten,
    get,
    java_method,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from tallygrove.llm.spans import WORD, find_all, let, word_count

WINDOW_WORDS = 3
_POSITION_RANGE = 2**31


def _count_characters(text: Column, exclude_pattern: str) -> Column:
    return length(regexp_replace(text, exclude_pattern, ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD))


def _count_repeated_lines(text: Column) -> Column:
    return let(
        _non_blank_lines(text), lambda lines: size(lines) - size(array_distinct(lines))
    )


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate key. Entries must sort by their key first."""

    def filter_duplicates(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key(entry).isin(key(get(ordered, i - 1)), key(get(ordered, i + 1)))

        return F.filter(ordered, is_duplicate)

    return let(sort_array(entries), filter_duplicates)


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    N-grams are first compared by hash, packed with their position into one integer for fast
    sorting. Only those with a duplicate hash are then compared word for word.
    """

    def count_covered_words(words: Column) -> Column:
        def get_ngram(pos: Column) -> list[Column]:
            return [words[pos + offset] for offset in range(WINDOW_WORDS)]

        def unpack_ngram(packed: Column) -> Column:
            pos = pmod(packed, _POSITION_RANGE).cast("int")
            return struct(
                concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("place")
            )

        positions = sequence(lit(0), size(words) - WINDOW_WORDS)
        hashed = transform(
            positions, lambda pos: F.hash(*get_ngram(pos)) * _POSITION_RANGE + pos
        )
        candidates = _find_duplicate_entries(
            hashed, lambda packed: shiftright(packed, 31)
        )
        repeated = _find_duplicate_entries(
            transform(candidates, unpack_ngram), lambda entry: entry["words"]
        )
        covered = transform(
            repeated["place"], lambda pos: sequence(pos, pos + WINDOW_WORDS - 1)
        )
        return when(size(words) > WINDOW_WORDS, size(array_distinct(flatten(covered))))

    return let(find_all(text, WORD), count_covered_words)


METRICS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": lambda text: _count_characters(text, r"\s+"),
    "n_letters": lambda text: _count_characters(text, r"[^\p{L}\p{M}]+"),
    "n_capitals": lambda text: _count_characters(text, r"\P{Lu}+"),
    "n_symbols": lambda text: _count_characters(text, r"[^#*$%&|<>]+"),
    "n_lines": lambda text: size(_non_blank_lines(text)),
    "n_dup_lines": _count_repeated_lines,
    "n_repeat_words": _count_repeated_words,
}


class Rule(NamedTuple):
    """A named rejection condition on a document's `text` and `METRICS`. A null result passes."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPETITIVE = Rule("repetitive", lambda m: 2 * m["n_repeat_words"] > m["n_words"])
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "word_length",
        lambda m: ~m["word_chars"].between(3 * m["n_words"], 12 * m["n_words"]),
    ),
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("few_letters", lambda m: 2 * m["n_letters"] < m["word_chars"]),
    Rule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
)


class CascadeStep(NamedTuple):
    """A rule's estimated cost per document and rejection rate among the documents that reach it."""

    rule: str
    nanoseconds: float
    rejects: float


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the metrics named in `report`, without a shuffle.

    Reported metrics are computed for every document, the others only when a rule needs them.
    The sample only determines rule order: `kept` is deterministic, but `rejected_by` may vary
    between runs for a document that fails several rules.

    All metrics are 0 for a null or empty text. Rows are evaluated independently, so duplicate rows
    and null ids have no effect. Existing columns with the output names are replaced.
    """
    with_metrics, conditions = _build_conditions(docs, rules, report)
    steps = plan_cascade(docs, rules, report, sample_size)
    reasons = (when(conditions[step.rule], step.rule) for step in steps)
    evaluated = with_metrics.withColumn(
        "rejected_by", coalesce(*reasons, lit(None).cast("string"))
    )
    return evaluated.withColumn("kept", col("rejected_by").isNull())


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_size: int = 2_000,
) -> list[CascadeStep]:
    """Return the rule evaluation order, estimated from about `sample_size` documents."""
    sample = docs.sample(min(1.0, sample_size / max(1, docs.count())), seed=0)
    return _order_rules(*_build_conditions(sample, rules, report))


def _build_conditions(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the documents with the reported metrics, and each rule's condition on those rows."""
    text = coalesce("text", lit(""))
    metrics = {
        name: zeroifnull(metric(text)).cast("bigint")
        for name, metric in METRICS.items()
    }
    with_metrics = docs.withColumns({name: metrics[name] for name in report})
    inputs = {"text": text, **metrics, **{name: col(name) for name in report}}
    return with_metrics, {rule.name: rule.rejects(inputs) for rule in rules}


def _order_rules(
    sample: DataFrame, conditions: Mapping[str, Column]
) -> list[CascadeStep]:
    """Greedily order the rules by how many remaining documents they reject per unit of cost."""
    outcomes = _profile_rules(sample, conditions)
    n_docs = max(1, sum(outcome.n for outcome in outcomes))
    cost = {
        name: max(1, sum(row.costs[name] for row in outcomes)) / n_docs
        for name in conditions
    }
    steps = []
    while cost:
        rejected = {
            name: sum(row.n for row in outcomes if row.broken[name]) for name in cost
        }
        best = max(cost, key=lambda name: (rejected[name] / cost[name], -cost[name]))
        n_remaining = max(1, sum(outcome.n for outcome in outcomes))
        steps.append(CascadeStep(best, cost.pop(best), rejected[best] / n_remaining))
        outcomes = [outcome for outcome in outcomes if not outcome.broken[best]]
    return steps


def _profile_rules(sample: DataFrame, conditions: Mapping[str, Column]) -> list:
    """Collect the document count `n` and rule `costs` for each set of failed rules (`broken`)."""
    clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def time_rule(name: str) -> Column:
        def evaluate(start_ns: Column) -> Column:
            return struct(
                conditions[name].alias("broken"), (clock - start_ns).alias("cost")
            )

        return let(clock, evaluate).alias(name)

    results = sample.select(*map(time_rule, conditions))
    failed = struct(
        *(results[name]["broken"].alias(name) for name in conditions)
    ).alias("broken")
    costs = struct(*(F.sum(results[name]["cost"]).alias(name) for name in conditions))
    return (
        results.groupBy(failed)
        .agg(count("*").alias("n"), costs.alias("costs"))
        .collect()
    )
