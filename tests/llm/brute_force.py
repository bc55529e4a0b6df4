"""Plain Python reference implementations of the operators, written for clarity rather than speed."""

import base64
import hashlib
import os
import re
from collections import Counter
from functools import cache
from itertools import combinations, groupby
from pathlib import Path

import tiktoken

from wardclock.llm.pre_tokens import SPLIT_PATTERN


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(items, n):
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def ngrams_or_whole(items, n):
    return ngrams(items, min(n, len(items))) if items else []


def near_duplicates(documents, shingle_words, min_percent):
    """Return (doc_id, n_shingles, component_id, kept) rows using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: set(ngrams_or_whole(words(lower(text)), shingle_words))
        for doc_id, text in documents
    }
    component_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if left and 100 * min(len(left), len(right)) >= min_percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= min_percent * (len(left) + len(right) - overlap):
                low, high = sorted((component_ids[left_id], component_ids[right_id]))
                component_ids = {
                    doc_id: low if label == high else label
                    for doc_id, label in component_ids.items()
                }
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in component_ids.items()
    ]


def quality_measures(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(ngrams(tokens, 3))
    starts = [
        start for start, trigram in enumerate(ngrams(tokens, 3)) if counts[trigram] > 1
    ]
    n_repeat_words = len({start + offset for start in starts for offset in range(3)})
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@cache
def library_encoding(file_name="byte_bpe_50k.tiktoken"):
    lines = (Path(os.environ["TOKENIZER_DIR"]) / file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def find_pii_spans(text):
    """Return (kind, start, end) for emails, IP addresses, card and phone numbers, ordered by kind, then start."""

    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def passes_luhn(candidate):
        doubled = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(candidate)))
        )
        return sum(value // 10 + value % 10 for value in doubled) % 10 == 0

    recognizers = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda s: max(map(int, s.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda s: 13 <= len(extract_digits(s)) <= 19 and passes_luhn(s),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda s: 9 <= len(extract_digits(s)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_secret_spans(text):
    """Return (kind, start, end) for secrets detected by regex, ordered by start, then kind."""
    detectors = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_spans(texts, length):
    """Remove repeated substrings of at least `length` bytes and return (removed spans, remaining bytes) per text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in contents
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in contents:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def match_url_rule(url, rules):
    """Return the URL's host, path and longest matching rule (None if no rule matches)."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lower(host), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(str(rule)), default=None),
    )


def measure_contamination(texts, benchmark_items, window_words=13):
    """Return (n_words, n_hit, sorted ids of matching benchmark items, contaminated) for each text."""

    def extract_normalized_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = {}
    for item_id, text in benchmark_items:
        for ngram in ngrams_or_whole(extract_normalized_words(text), window_words):
            item_ids_by_ngram.setdefault(ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    results = []
    for tokens in map(extract_normalized_words, texts):
        hits, item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(ngrams(tokens, length)):
                if ngram in item_ids_by_ngram:
                    hits |= set(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                len(tokens),
                len(hits),
                sorted(item_ids),
                len(hits) > 0 and 20 * len(hits) >= len(tokens),
            )
        )
    return results


def maximal_conversations(turns):
    """Return (conv_id, n_turns, n_copies, ChatML text) for each distinct conversation that is not a prefix of another.

    Expects (conv_id, turn, role, text) rows with no tied turn numbers or nulls.
    """
    logs = {
        conv_id: [row[2:] for row in rows]
        for conv_id, rows in groupby(sorted(set(turns)), lambda row: row[0])
    }
    results = []
    for conv_id, log in logs.items():
        duplicate_ids = [other_id for other_id, other in logs.items() if other == log]
        is_prefix = any(
            other != log and other[: len(log)] == log for other in logs.values()
        )
        if conv_id == min(duplicate_ids) and not is_prefix:
            text = "".join(
                f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in log
            )
            results.append((conv_id, len(log), len(duplicate_ids), text))
    return results
