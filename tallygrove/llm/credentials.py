"""Detect secrets in text and classify them by the number of owners that share them.

Example keys from tutorials appear under many unrelated owners, while a live credential appears
only under the owner who leaked it. Candidates are compared by SHA-256 hash, so their plaintext
values are never shuffled or stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    log2,
    regexp_extract,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from tallygrove.llm.corpus import join_annotations, document_key
from tallygrove.llm.spans import Detector, detect
from tallygrove.operators.joins import lookup
from tallygrove.sources.workspace import materialize

_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_URL_PASSWORD = r"://[^\s:/@]++:([^\s/@]{6,}+)@"
# Keywords that mark a value as a placeholder.
_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|password|your|xxxx"


def _extract_assigned_value(match: Column) -> Column:
    return regexp_extract(match, _ASSIGNMENT, 1)


def _mixes_cases_and_digits(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]")


# Matches from these detectors are always reported.
KNOWN_FORMATS = (
    Detector(
        "assign", _ASSIGNMENT, lambda match: length(_extract_assigned_value(match)) >= 6
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}", clue="AKIA"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# These detectors produce many false positives, so only matches classified as `live` are reported.
LOOSE_FORMATS = (
    Detector("url", _URL_PASSWORD, clue="://"),
    Detector("opaque", "[A-Za-z0-9+/_-]{24,}=*", _mixes_cases_and_digits),
)
KINDS = tuple(detector.kind for detector in KNOWN_FORMATS + LOOSE_FORMATS)


def find_secrets(
    docs: DataFrame,
    owner_col: str = "source",
    repo_col: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repos: int = 20,
    min_entropy: float = 3.0,
) -> DataFrame:
    """Add `secrets`: spans in text order, with `kind`, `verdict`, `n_owners` and `n_repositories`.

    A value is classified as `example` if it appears under at least `min_example_owners` owners, or
    under multiple owners and in at least `min_example_repos` repositories. Otherwise it is `live`
    if it has at least `min_entropy` bits per character and no placeholder keyword. All other
    values are classified as `placeholder`.

    Null and empty texts get an empty array. Null owners count as a single owner, and an owner's
    null repositories as a single repository, so duplicate rows don't inflate the counts. An
    existing `secrets` column is replaced.
    """
    candidates = materialize(_find_candidates(docs, owner_col, repo_col, min_entropy))
    n_owners = col("n_owners")
    n_repos = col("n_repositories")
    is_example = (n_owners >= min_example_owners) | (
        (n_owners > 1) & (n_repos >= min_example_repos)
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    is_known_format = col("kind").isin([detector.kind for detector in KNOWN_FORMATS])
    span = struct("start", "end", "kind", "verdict", n_owners, n_repos)
    annotations = (
        lookup(candidates, _count_ownership(candidates), ["hash"], size="mentions")
        .withColumn("verdict", verdict)
        .filter(is_known_format | (col("verdict") == "live"))
        .groupBy("key")
        .agg(sort_array(collect_set(span)).alias("secrets"))
    )
    return join_annotations(docs, annotations).withColumn(
        "secrets", coalesce("secrets", array())
    )


def _find_candidates(
    docs: DataFrame, owner_col: str, repo_col: str, min_entropy: float
) -> DataFrame:
    """Return one row per match with its offsets, the hash of its value and a `looks_live` flag."""
    kind = col("kind")
    match = col("value")
    value = col("secret")
    secret = (
        when(kind == "assign", _extract_assigned_value(match))
        .when(kind == "url", regexp_extract(match, _URL_PASSWORD, 1))
        .otherwise(match)
    )
    provenance = {
        "key": document_key(),
        "owner": col(owner_col),
        "repository": col(repo_col),
    }
    return (
        docs.select(
            *(column.alias(name) for name, column in provenance.items()), "text"
        )
        .select(*provenance, inline(detect(col("text"), KNOWN_FORMATS + LOOSE_FORMATS)))
        .withColumn("secret", secret)
        .withColumn("hash", unhex(sha2(value, 256)))
        .withColumn(
            "looks_live", (_entropy(value) >= min_entropy) & ~value.rlike(_PLACEHOLDER)
        )
        .drop("value", "secret")
    )


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(value, character)) / length(value)
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(value, "")), lit(0.0), add_entropy_term)


def _count_ownership(candidates: DataFrame) -> DataFrame:
    """Compute exact owner, repository and mention counts per hash.

    Each step uses partial aggregation, so frequent hashes don't cause skew.
    """
    return (
        candidates.groupBy("hash", "owner", "repository")
        .agg(count("*").alias("mentions"))
        .groupBy("hash", "owner")
        .agg(count("*").alias("n_repositories"), F.sum("mentions").alias("mentions"))
        .groupBy("hash")
        .agg(
            count("*").alias("n_owners"),
            F.sum("n_repositories").alias("n_repositories"),
            F.sum("mentions").alias("mentions"),
        )
    )
