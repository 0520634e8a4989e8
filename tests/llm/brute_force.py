"""Brute-force reference checks that validate each corpus query's rows against its input tables."""

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from fractions import Fraction
from hashlib import sha256
from itertools import accumulate, combinations, cycle

import xxhash

from tests.helpers import assert_rows_equal

Rows = list[dict]
TableLoader = Callable[[str], Rows]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def columns(rows: Rows, *names: str) -> list[tuple]:
    return [tuple(row[name] for name in names) for row in rows]


def _extract_digits(match: re.Match) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
# Prefilter on these substrings to avoid quadratic regex search time on very long words.
_REQUIRED_SUBSTRINGS = {"email": "@", "ip": "."}


def _check_spans(rows: Rows, docs: Rows, rules: dict, sort_key: Callable) -> None:
    expected, actual_spans = [], defaultdict(set)
    for row in rows:
        actual_spans[row["doc_id"]].update(row["spans"].split(","))
    for doc in docs:
        text = doc["text"] or ""
        spans = [
            (rule_idx, match.start(), f"{kind}:{match.start()}:{match.end()}")
            for rule_idx, (kind, (pattern, is_valid)) in enumerate(rules.items())
            if _REQUIRED_SUBSTRINGS.get(kind, "") in text
            for match in filter(is_valid, re.finditer(pattern, text))
        ]
        labels = [span[2] for span in sorted(spans, key=sort_key)]
        counts = [
            sum(span[0] == rule_idx for span in spans) for rule_idx in range(len(rules))
        ]
        expected.append(
            (doc["doc_id"], *counts, sha256(",".join(labels).encode()).hexdigest())
        )
        assert actual_spans[doc["doc_id"]] >= set(labels)
    assert_rows_equal(
        columns(rows, "doc_id", *(f"n_{kind}" for kind in rules), "base_sha256"),
        expected,
    )


def personal_data_spans(rows: Rows, load_table: TableLoader) -> None:
    _check_spans(rows, load_table("documents"), PII_RULES, lambda span: span)


def secret_spans(rows: Rows, load_table: TableLoader) -> None:
    _check_spans(
        rows, load_table("documents"), SECRET_RULES, lambda span: (span[1], span[0])
    )


def template_line_removal(rows: Rows, load_table: TableLoader) -> None:
    def tokenize(line: str) -> tuple[str, ...]:
        has_letters = any(map(str.isalpha, line))
        return tuple(
            "<*>" if has_letters and re.search("[0-9]", word) else word
            for word in words(line)
        )

    def get_token_keys(line: str) -> list[tuple]:
        tokens = tokenize(line)
        return [
            (len(tokens), tokens[:2], pos, token) for pos, token in enumerate(tokens)
        ]

    def extract_template(line: str) -> tuple[str, ...]:
        supports = [support_by_key[key] for key in get_token_keys(line)]
        cutoff = sorted(supports, reverse=True)[-(-7 * len(supports) // 10) - 1]
        return tuple(
            word if 2 * n > cutoff else "<*>"
            for word, n in zip(tokenize(line), supports)
        )

    docs = columns(load_table("documents"), "doc_id", "text")
    lines = [
        (doc, line)
        for doc in docs
        for line in (doc[1] or "").split("\n")
        if words(line)
    ]
    line_by_tokens = {tokenize(line): line for _, line in lines}
    support_by_key = Counter(
        key for line in line_by_tokens.values() for key in get_token_keys(line)
    )
    doc_freq = Counter(
        template
        for _, template in {(doc, extract_template(line)) for doc, line in lines}
    )
    boilerplate = {line for _, line in lines if doc_freq[extract_template(line)] >= 5}
    expected = [
        (
            doc_id,
            text
            and "\n".join(line for line in text.split("\n") if line not in boilerplate),
        )
        for doc_id, text in docs
    ]
    assert_rows_equal(columns(rows, "doc_id", "text"), expected)


def document_order(doc: tuple[int | None, str | None]) -> tuple:
    doc_id, text = doc
    digest = xxhash.xxh64_digest((text or "").encode(), 42)
    return (
        doc_id is None,
        doc_id or 0,
        42 if text is None else int.from_bytes(digest, signed=True),
    )


def repeated_span_removal(rows: Rows, load_table: TableLoader) -> None:
    def iter_minimal_windows(word_counts: list[int]) -> Iterable[range]:
        for start in range(len(word_counts)):
            for length, total in enumerate(
                accumulate(word_counts[start : start + 32]), 1
            ):
                if total >= 32 or (length >= 3 and total >= 24):
                    yield range(start, start + length)
                    break

    def get_candidate_spans(
        word_counts: list[int], tokens: list[str]
    ) -> list[tuple[int, int]]:
        n = len(word_counts)
        offsets = [0, *accumulate(word_counts)]
        forward_spans = {
            offsets[w.start]: offsets[w.stop] for w in iter_minimal_windows(word_counts)
        }
        spans = {
            (offsets[n - w.stop], offsets[n - w.start])
            for w in iter_minimal_windows(word_counts[::-1])
        }
        hashes = [zlib.crc32(token.encode()) for token in tokens]
        for start in range(len(tokens) - 50):
            inner_starts = forward_spans.keys() & range(start + 1, start + 51)
            if all(
                forward_spans[span_start] >= start + 51 for span_start in inner_starts
            ):
                span_start = min(range(start, start + 20), key=hashes.__getitem__)
                spans.add((span_start, span_start + 32))
        return sorted(spans | forward_spans.items())

    docs = columns(load_table("documents"), "doc_id", "text")
    seen = set()
    cleaned = {}
    for doc_id, text in sorted(set(docs), key=document_order):
        body = (text or "").lstrip()
        sentences = re.findall(
            r"""(?s)(?=.).*?(?:[.!?]["')\]]{0,3}\s+|\n\s*|\Z)""", body
        )
        tokens, duplicate_positions = body.split(), set()
        for start, stop in get_candidate_spans(
            [len(sentence.split()) for sentence in sentences], tokens
        ):
            span_tokens = tuple(tokens[start:stop])
            duplicate_positions.update(
                range(start, stop) if span_tokens in seen else ()
            )
            seen.add(span_tokens)
        indexed_words = enumerate(re.findall(r"\S+\s*", body))
        deduped_body = "".join(
            word for pos, word in indexed_words if pos not in duplicate_positions
        )
        cleaned[doc_id, text] = text and text.removesuffix(body) + deduped_body
    assert_rows_equal(
        columns(rows, "doc_id", "text"), [(doc[0], cleaned[doc]) for doc in docs]
    )


def assert_balanced_shards(rows: Rows, shards: int) -> None:
    """Assert slots are contiguous and shard sizes are within twice the max document size of the mean."""
    sizes = [row["size"] for row in rows]
    assert {row["shard"] for row in rows} <= set(range(shards))
    for shard in range(shards):
        shard_rows = [row for row in rows if row["shard"] == shard]
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        deviation = sum(row["size"] for row in shard_rows) - sum(sizes) / shards
        assert abs(deviation) <= 2 * max(sizes, default=0)


def shard_assignment(rows: Rows, load_table: TableLoader) -> None:
    encoded = [
        (doc["doc_id"], (doc["text"] or "").encode()) for doc in load_table("documents")
    ]
    expected = [
        (doc_id, len(raw) + 1, zlib.crc32(raw), "bytes", None)
        for doc_id, raw in encoded
    ]
    assert_rows_equal(
        columns(rows, "doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )
    assert_balanced_shards(rows, 16)


def compute_source_targets(sizes: Counter) -> dict[str | None, Fraction]:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        scale = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        capped_sources = [
            source for source in weights if scale * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(scale * weights.pop(source), 3 * sizes[source])
    return targets


def source_mixture(rows: Rows, load_table: TableLoader) -> None:
    docs, sizes = load_table("documents"), Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words(doc["text"]))
    targets = compute_source_targets(sizes)
    expected = [
        (doc_id, len(words(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in columns(docs, "doc_id", "text", "source")
    ]
    assert_rows_equal(
        columns(rows, "doc_id", "size", "source_size", "target"), expected
    )
    assert len(set(sizes.values())) == len(sizes)
    for source, size in (+sizes).items():
        source_rows, rate = [
            row for row in rows if row["source_size"] == size
        ], targets[source] / size
        assert all(
            abs(row["taken"] / row["size"] - rate) < 1
            for row in source_rows
            if row["size"]
        )
        deviation = sum(row["taken"] for row in source_rows) - targets[source]
        assert abs(deviation) <= max(row["size"] for row in source_rows) / 2


def simhash(text: str | None) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - 2, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(tokens[i : i + 3]).encode(), 42) for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_near_duplicates(
    fingerprints: Iterable[int], max_distance: int = 3
) -> dict[int, frozenset]:
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(groups, 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and a not in groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def simhash_components(rows: Rows, load_table: TableLoader) -> None:
    fingerprints = [
        (doc["doc_id"], simhash(doc["text"])) for doc in load_table("documents")
    ]
    groups = group_near_duplicates(value for _, value in fingerprints)
    ids_by_group = defaultdict(set)
    for doc_id, value in fingerprints:
        ids_by_group[groups[value]].add(doc_id)
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(ids_by_group[groups[value]] - {None}, default=None),
        )
        for doc_id, value in fingerprints
    ]
    assert_rows_equal(columns(rows, "doc_id", "fingerprint", "component_id"), expected)


def toxicity_scores(rows: Rows, load_table: TableLoader) -> None:
    doc_ids = [doc["doc_id"] for doc in load_table("documents")]
    expected = [
        (n, n is not None and zlib.crc32(str(n).encode()) % 3 == 1) for n in doc_ids
    ]
    assert_rows_equal(columns(rows, "doc_id", "held_out"), expected)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    labels = dict(columns(load_table("labels"), "doc_id", "toxic"))
    clean, toxic = (
        [
            row["score"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        for label in (0, 1)
    )
    assert sum(a > b for a in toxic for b in clean) >= 0.9 * len(toxic) * len(clean)
    assert sum(score >= 0.7 for score in toxic) >= 0.7 * len(toxic)
    assert sum(score >= 0.7 for score in clean) <= 0.03 * len(clean)
