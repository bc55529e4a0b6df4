"""Allow or block pages by URL, applying a few explicit rules first and falling back to a large blocklist."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    flatten,
    least,
    lit,
    min_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from wardclock.functions.columns import alias_columns, unique_column_name
from wardclock.llm.arrays import let
from wardclock.llm.batches import sliced_udf, store, store_with_metrics
from wardclock.llm.digest_index import BYTES_PER_ENTRY, DigestIndex, digest
from wardclock.operators.lookup import lookup_join
from wardclock.operators.tuning import prevent_inlining

ALLOW, BLOCK = "allow", "block"

_SHARD_BYTES = 32 << 20


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def evaluate_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_index_bytes: int = 4 << 30,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, matching `rule`, matching blocklist entry (`listed_as`) and `verdict`.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lowercased, and the path continues to `?` or `#`.
    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is blocked if
    it is on the blocklist. A null URL, or one without `://`, has an empty host and path and is allowed.

    A blocklist `entry` is a domain, optionally followed by whole path segments. It also matches subdomains and
    subpaths, ignoring any username, port or trailing dot in the host. The most specific match is reported. Null,
    blank and duplicate entries are ignored. Lookups use a `DigestIndex` to avoid shuffling the pages. If the index
    would exceed `max_index_bytes` per executor, a join is used instead, with the same result.
    """
    entries, metrics = _normalize_blocklist(blocklist)
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": _ascii_lower(host), "path": path})

    keys = _build_lookup_keys(
        col("host"), col("path"), metrics["labels"] or 1, metrics["segments"] or 0
    )
    if (index_bytes := metrics["bytes"] or 0) <= max_index_bytes:
        index = DigestIndex.build(
            entries, max((index_bytes // _SHARD_BYTES).bit_length(), 1)
        )
        annotated = _match_by_index(parsed, keys, index)
    else:
        annotated = _match_by_join(parsed, keys, entries)

    rule = _longest_matching_rule(col("host"), col("path"), rules)
    blocklist_verdict = when(col("listed_as").isNull(), ALLOW).otherwise(BLOCK)
    return annotated.withColumns(
        {"rule": rule["rule"], "verdict": coalesce(rule["verdict"], blocklist_verdict)}
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_domain(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _normalize_blocklist(
    blocklist: DataFrame,
) -> tuple[DataFrame, dict[str, int | None]]:
    """Return the entries as lookup keys, plus their index size and maximum domain label and path segment counts."""
    stripped = regexp_replace(
        trim(col("entry").cast("string")), r"\A[A-Za-z]+://|/\z", ""
    )
    host, path = (
        regexp_extract(stripped, "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    entries = (
        blocklist.filter(host != "")
        .select(concat(_extract_domain(_ascii_lower(host)), path).alias("entry"))
        .distinct()
    )
    return store_with_metrics(
        entries.filter("entry != ''").withColumn("digest", digest(col("entry"))),
        bytes=F.sum(octet_length("entry") + BYTES_PER_ENTRY),
        labels=F.max(size(split(substring_index("entry", "/", 1), r"\."))),
        segments=F.max(size(split("entry", "/")) - 1),
    )


def _build_lookup_keys(
    host: Column, path: Column, max_labels: int, max_segments: int
) -> Column:
    """Build every key that could match a page, up to the blocklist's maximum depth, most specific first."""

    def descending_depths(text: Column, separator: str, max_depth: int) -> Column:
        return sequence(
            least(size(split(text, separator, max_depth + 1)), lit(max_depth)),
            lit(1),
            lit(-1),
        )

    def build_keys(domain: Column, paths: Column) -> Column:
        parents = transform(
            descending_depths(domain, r"\.", max_labels),
            lambda depth: _substring_index(domain, ".", -depth),
        )
        return flatten(
            transform(
                parents,
                lambda parent: transform(paths, lambda path: concat(parent, path)),
            )
        )

    paths = transform(
        descending_depths(path, "/", max_segments + 1),
        lambda depth: _substring_index(path, "/", depth),
    )
    return let(
        _extract_domain(host),
        lambda domain: let(paths, lambda prefixes: build_keys(domain, prefixes)),
    )


def _substring_index(text: Column, separator: str, count: Column) -> Column:
    return call_function("substring_index", text, lit(separator), count)


def _match_by_index(pages: DataFrame, keys: Column, index: DigestIndex) -> DataFrame:
    def find_first_match(probes: pa.ListArray) -> pa.Array:
        key_strings, digests = probes.flatten().flatten()
        is_match = index.contains(digests.to_numpy(), key_strings)
        first_indices = pc.index_in(
            np.arange(len(probes)), pc.list_parent_indices(probes).filter(is_match)
        )
        return key_strings.filter(is_match).take(first_indices).cast(pa.string())

    probes_col = unique_column_name("probes", pages)
    pages = pages.withColumn(
        probes_col,
        transform(
            keys, lambda key: struct(*alias_columns(key=key, digest=digest(key)))
        ),
    )
    listed_as = sliced_udf(pages.sparkSession, find_first_match, pa.string())(
        probes_col
    )
    return prevent_inlining(
        prevent_inlining(pages, probes_col).withColumn("listed_as", listed_as),
        "listed_as",
    ).drop(probes_col)


def _match_by_join(pages: DataFrame, keys: Column, entries: DataFrame) -> DataFrame:
    """Add `listed_as` using joins. Pages with the same most specific key share all keys and are looked up once."""
    key_col = unique_column_name("key", pages)
    match_col = unique_column_name("found", pages)
    probes = pages.select(keys.alias("keys")).distinct()
    probes = probes.select(
        col("keys")[0].alias(key_col), posexplode("keys").alias("rank", "entry")
    )
    matches = (
        lookup_join(probes, entries, "entry", "left_semi")
        .groupBy(key_col)
        .agg(min_by("entry", "rank").alias(match_col))
    )
    joined = lookup_join(pages.withColumn(key_col, keys[0]), store(matches), key_col)
    return joined.withColumn("listed_as", col(match_col)).drop(key_col, match_col)


def _longest_matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule's verdict is {ALLOW} or {BLOCK}, not {invalid_verdicts.pop()}."
        )

    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        return when(
            is_match,
            struct(*alias_columns(rule=lit(str(rule)), verdict=lit(rule.verdict))),
        )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK, str(rule))
    )
    return coalesce(
        *map(match_rule, rules_by_priority),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )
