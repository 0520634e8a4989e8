"""Personal data (PII) detection using strict formats and context patterns bootstrapped from them.

Valid e-mail addresses, IP addresses, card numbers and phone numbers are the *seeds*. The words
around any candidate identifier form *patterns*, such as `call me _`. A pattern that mostly matches
known identifiers of one kind labels its other matches with that kind, and those in turn provide
evidence for further patterns (after Agichtein and Gravano, "Snowball", DL 2000). This lets the job
learn corpus-specific phone formats and obfuscated addresses. No Python runs on executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    expr,
    forall,
    inline,
    left,
    length,
    lit,
    lower,
    lpad,
    md5,
    regexp_replace,
    reverse,
    right,
    sequence,
    sort_array,
    split,
    substr,
    transform,
    unhex,
    when,
)

from tallygrove.llm.corpus import join_annotations, document_key
from tallygrove.llm.spans import Detector, detect, find_all, let, matches, replace_spans
from tallygrove.operators.joins import lookup
from tallygrove.sources.workspace import materialize

# Candidate identifiers: an obfuscated e-mail address, hexadecimal groups, a number with
# separators, or a word containing a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?U)(?<![\w.+@-])(?:"
    r"[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
    r"|[0-9A-Fa-f]{1,4}+(?:::?+[0-9A-Fa-f]{1,4}+){2,7}+(?!\w)"
    r"|\+?\(?[0-9]++(?:\)?+[ ./-]?+\(?+[0-9]++){0,9}+(?![.+-]?[\w@])"
    r"|(?=[\p{L}_.+-]*+[0-9@])\w++(?:[.+@-]\w++)*+)"
)
_CANDIDATE_PREFILTER = r"[0-9@\[(]"
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARS = 64
# Pseudocount of non-PII matches added to each pattern, so that rare patterns score low.
_CONFIDENCE_SMOOTHING = 2


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    def passes_luhn(padded: Column) -> Column:
        def add_digit(acc: Column, pos: Column) -> Column:
            digit = substr(padded, pos, lit(1)).cast("int") * (1 + pos % 2)
            return acc + when(digit > 9, digit - 9).otherwise(digit)

        return aggregate(sequence(lit(1), lit(20)), lit(0), add_digit) % 10 == 0

    digits = _extract_digits(value)
    return length(digits).between(13, 19) & let(lpad(digits, 20, "0"), passes_luhn)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers don't change what matches. They keep matching time
# linear and stack depth constant on very long runs of letters or digits.
FORMATS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, clue="+"),
)
KINDS = tuple(detector.kind for detector in FORMATS)


def find_personal_data(docs: DataFrame, min_confidence: float = 0.6) -> DataFrame:
    """Add `seed_spans` (strict format matches) and `learned_spans` (context pattern matches).

    Both are arrays of (`kind`, `start`, `end`); a learned span also has the `pattern` that labeled
    it and its `confidence`, and never overlaps a seed span. A pattern is trusted once the fraction
    of its distinct matches known to be of one kind reaches `min_confidence`. Ties go to the kind,
    then the pattern, that sorts last.

    Null and empty texts get empty arrays. Duplicate texts or rows add no evidence and get the same
    spans. Ids don't affect the result and may be null. Existing columns with the output names are
    replaced.
    """
    mentions = materialize(_find_mentions(docs))
    unlabeled = mentions.filter("kind IS NULL").select(
        "key", "instance", "start", "end"
    )
    learned = (
        lookup(unlabeled, _bootstrap(mentions, min_confidence), ["instance"])
        .filter("kind IS NOT NULL")
        .groupBy("key")
        .agg(
            expr(
                "collect_set(struct(kind, start, end, confidence, pattern)) AS learned_spans"
            )
        )
    )

    def overlaps_no_seed(span: Column) -> Column:
        return forall(
            "seed_spans",
            lambda seed: (seed["end"] <= span["start"])
            | (span["end"] <= seed["start"]),
        )

    seeds = transform(
        detect(col("text"), FORMATS), lambda span: span.dropFields("value")
    )
    new_spans = sort_array(
        F.filter(coalesce("learned_spans", array()), overlaps_no_seed)
    )
    return join_annotations(docs.withColumn("seed_spans", seeds), learned).withColumn(
        "learned_spans", new_spans
    )


def redact_personal_data(
    annotated: DataFrame, replacement: str = "[redacted]"
) -> DataFrame:
    """Redact the spans found by `find_personal_data` from `text`, and drop the span columns."""
    learned = transform(
        "learned_spans", lambda span: span.dropFields("confidence", "pattern")
    )
    text = replace_spans(col("text"), concat("seed_spans", learned), replacement)
    return annotated.withColumn("text", text).drop("seed_spans", "learned_spans")


def _find_mentions(docs: DataFrame) -> DataFrame:
    """Return each candidate's span, hash, context patterns and, if it contains a seed, `kind`."""
    text, value = col("text"), col("value")
    candidates = (
        docs.filter(text.rlike(_CANDIDATE_PREFILTER))
        .select(document_key().alias("key"), "text")
        .select("key", inline(matches(text, _CANDIDATE_PATTERN)))
        .filter(length(value) >= _MIN_IDENTIFIER_LENGTH)
    )
    kinds = [
        when(exists(find_all(value, d.pattern), d.accepts), d.kind) for d in FORMATS
    ]
    context_chars = lit(_CONTEXT_CHARS)
    with_context = candidates.select(
        "key",
        "start",
        "end",
        unhex(md5(lower(value))).alias("instance"),
        coalesce(*kinds).alias("kind"),
        reverse(find_all(lower(right("before", context_chars)), r"\p{L}+")).alias(
            "before"
        ),
        find_all(lower(left("after", context_chars)), r"\p{L}+").alias("after"),
    )
    patterns = """array_compact(array(
        get(before, 0) || ' _',
        get(before, 1) || ' ' || get(before, 0) || ' _',
        get(before, 0) || ' _ ' || get(after, 0)))"""
    return with_context.withColumn("patterns", expr(patterns)).drop("before", "after")


def _bootstrap(mentions: DataFrame, min_confidence: float) -> DataFrame:
    """Alternately score patterns and instances until convergence; return the learned instances."""
    edges = mentions.select(
        "instance", "kind", explode("patterns").alias("pattern")
    ).distinct()
    graph = edges.withColumn("confidence", expr("if(kind IS NULL, 0D, 1D)"))
    learned = None
    while True:
        graph = materialize(graph)
        new_matches = materialize(_find_trusted_matches(graph, min_confidence))
        learned = new_matches if learned is None else learned.union(new_matches)
        if new_matches.isEmpty():
            return learned
        labels = new_matches.selectExpr(
            "instance", "kind AS new_kind", "confidence AS new_confidence"
        )
        graph = lookup(graph, labels, ["instance"]).selectExpr(
            "instance",
            "coalesce(kind, new_kind) AS kind",
            "pattern",
            "coalesce(new_confidence, confidence) AS confidence",
        )


def _find_trusted_matches(graph: DataFrame, min_confidence: float) -> DataFrame:
    """Return unlabeled instances that match a trusted pattern, each with its best such pattern."""
    # Decimal sums are exact, so the labels don't depend on row order.
    score_exprs = (
        f"struct(double(sum(if(kind = '{kind}', cast(confidence AS decimal(7, 6)), 0)))"
        f" / (count(*) + {_CONFIDENCE_SMOOTHING}) AS confidence, '{kind}' AS kind, pattern)"
        for kind in KINDS
    )
    trusted = (
        graph.groupBy("pattern")
        .agg(
            count("*").alias("instances"),
            expr(f"greatest({', '.join(score_exprs)}) AS verdict"),
        )
        .filter(col("verdict.confidence") >= min_confidence)
    )
    unlabeled = graph.filter("kind IS NULL").select("instance", "pattern")
    return (
        lookup(unlabeled, trusted, ["pattern"], size="instances")
        .filter("verdict IS NOT NULL")
        .groupBy("instance")
        .agg(F.max("verdict").alias("verdict"))
        .select("instance", "verdict.*")
    )
