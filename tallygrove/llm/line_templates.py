"""Boilerplate line detection using log-parser-style template mining.

Lines are routed through a fixed-depth parse tree, first by token count and then by their leading
tokens (He, Zhu, Zheng and Lyu, "Drain", ICWS 2017). Within a leaf, fields that vary between lines
become wildcards. Drain finds them by comparing lines sequentially; this module uses per-position
token counts instead, so the result is order-independent and a skewed leaf can be split.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    greatest,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tallygrove.llm.corpus import (
    join_annotations,
    document_key,
    join_with_prefilter,
    evaluate_once,
)
from tallygrove.llm.spans import WORD, find_all, let
from tallygrove.operators.joins import lookup
from tallygrove.sources.workspace import materialize

WILDCARD = "<*>"
# A leaf with more distinct lines is treated as skewed and distributed across tasks by token.
VARIANTS_PER_TASK = 2_000


def drop_template_lines(
    docs: DataFrame, min_documents: int = 5, depth: int = 2, similarity: float = 0.7
) -> DataFrame:
    """Remove `find_template_lines` matches from `text` and list their numbers in `dropped_lines`.

    Every occurrence is removed, so deduplicate documents first. Blank lines are kept, a text with
    all lines removed becomes empty, and a null text stays null. Duplicate rows count as one
    document and get the same result; ids may be null. Any existing `dropped_lines` is replaced.
    """
    annotations = (
        find_template_lines(docs, min_documents, depth, similarity)
        .groupBy("key")
        .agg(sort_array(collect_set("line_no")).alias("dropped_lines"))
    )
    dropped = col("dropped_lines")

    def join_kept_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(transform(kept_indices, lambda line_no: lines[line_no]), "\n")

    cleaned_text = when(dropped.isNotNull(), let(split("text", "\n"), join_kept_lines))
    return join_annotations(docs, annotations).withColumns(
        {
            "text": coalesce(cleaned_text, "text"),
            "dropped_lines": coalesce(dropped, array()),
        }
    )


def find_template_lines(
    docs: DataFrame, min_documents: int = 5, depth: int = 2, similarity: float = 0.7
) -> DataFrame:
    """Return the lines whose `template` appears in at least `min_documents` documents.

    Each row has the document `key`, a zero-based `line_no` and the template's `n_documents`. A leaf
    groups lines with the same token count and the same first `depth` tokens. Tokens containing a
    digit are masked as wildcards up front, and at least a `similarity` fraction of a line's tokens
    is never generalized further.
    """
    lines = _route_lines(docs, depth)
    # A leaf with fewer lines can't contain a frequent template, which filters out most prose.
    leaves = lines.groupBy("leaf").count().filter(col("count") >= min_documents)
    tokens = _mask_tokens(find_all(col("line"), WORD), col("line"))
    candidates = materialize(
        join_with_prefilter(lines, leaves, "leaf", "count")
        .select("key", "line_no", "leaf", tokens.alias("tokens"))
        .withColumn("wording", unhex(md5(array_join("tokens", " "))))
    )
    templates = materialize(_mine_templates(candidates, similarity))
    occurrences = candidates.select("key", "line_no", "wording")
    parsed = lookup(occurrences, templates, ["wording"], size="lines").drop(
        "wording", "lines"
    )
    frequent_templates = (
        parsed.groupBy("template")
        .agg(count_distinct("key").alias("n_documents"), count("*").alias("lines"))
        .filter(col("n_documents") >= min_documents)
    )
    return join_with_prefilter(parsed, frequent_templates, "template", "lines").drop(
        "lines"
    )


def _route_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Return each non-blank line with its `leaf`, a hash of its path through the parse tree."""
    line = col("line")
    leaf = let(
        find_all(line, WORD),
        lambda tokens: xxhash64(
            size(tokens), _mask_tokens(F.slice(tokens, 1, depth), line)
        ),
    )
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(line.rlike(WORD))
        .withColumn("leaf", evaluate_once(leaf))
    )


def _mask_tokens(tokens: Column, line: Column) -> Column:
    """Mask tokens that contain a digit. Lines without letters are data and are left unchanged."""
    masked = transform(
        tokens, lambda word: when(word.rlike("[0-9]"), WILDCARD).otherwise(word)
    )
    return when(line.rlike(r"\p{L}"), masked).otherwise(tokens)


def _mine_templates(lines: DataFrame, similarity: float) -> DataFrame:
    """Return the `template` and number of `lines` for each distinct line variant (`wording`).

    A token's support is the number of variants in its leaf that have it in the same position. A
    line's highest-support tokens are constants, as is any other token with more than half the
    minimum support among them.
    """
    leaf_sizes = lines.groupBy("leaf").agg(count_distinct("wording").alias("crowd"))
    skewed_leaves = materialize(leaf_sizes.filter(col("crowd") > VARIANTS_PER_TASK))
    variants = lines.groupBy("wording", "leaf", "tokens").agg(count("*").alias("lines"))
    variants = lookup(variants, skewed_leaves, ["leaf"], size="crowd")
    token_keys = ["leaf", "at", "token"]
    is_skewed = col("crowd").isNotNull()

    def explode_tokens(df: DataFrame) -> DataFrame:
        return df.select(
            "leaf", "wording", "lines", posexplode("tokens").alias("at", "token")
        )

    # A non-skewed leaf is processed in one task, which avoids shuffling its exploded tokens.
    regular = explode_tokens(variants.filter(~is_skewed).repartition("leaf"))
    regular = regular.withColumn(
        "support", count("*").over(Window.partitionBy(token_keys))
    )
    skewed = explode_tokens(variants.filter(is_skewed))
    support_counts = skewed.groupBy(token_keys).agg(count("*").alias("support"))
    skewed = lookup(skewed, support_counts, token_keys, size="support")
    return _generalize_variants(regular, similarity).union(
        _generalize_variants(skewed, similarity)
    )


def _generalize_variants(token_rows: DataFrame, similarity: float) -> DataFrame:
    n_constants = ceil(size("fields") * lit(similarity).cast("decimal(7, 6)")).cast(
        "int"
    )
    cutoff = element_at(
        sort_array("fields.support", False), greatest(n_constants, lit(1))
    )

    def generalize(field: Column) -> Column:
        return when(2 * field["support"] > col("weakest"), field["token"]).otherwise(
            WILDCARD
        )

    return (
        token_rows.groupBy("leaf", "wording", "lines")
        .agg(sort_array(collect_list(struct("at", "token", "support"))).alias("fields"))
        .withColumn("weakest", evaluate_once(cutoff))
        .withColumn("template", array_join(transform("fields", generalize), " "))
        .select("wording", "lines", "template")
    )
