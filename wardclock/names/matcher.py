"""Entity resolution model, trained on the alias list, that links abbreviations, site codes and truncated names to hospitals.

Candidates are generated by token blocking. A token (the `clue` column) is a word, a bigram or a listed name's
initials, scoped either globally or to one region and peer group. A token unique to one hospital identifies it.
Shared tokens, such as 'general', are combined with the name's other tokens to narrow the match to one hospital.
The nearest listed name within two edits is also a candidate. Each name has few candidates regardless of list size.

The weight of each token kind is learnt from a labelled trial set. Some aliases and some entire hospitals are
masked from the list and matched as if they were new, as is each hospital's name with one character deleted.
Part of the trial set is held out from training to measure precision and recall.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    length,
    levenshtein,
    lit,
    log1p,
    lower,
    max_by,
    overlay,
    pmod,
    regexp_extract_all,
    rpad,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from wardclock.functions.columns import alias_columns, sum_columns
from wardclock.functions.text import normalise_name, strip
from wardclock.models.classifier import with_probability
from wardclock.names.aliases import all_spellings, resolve_chains
from wardclock.operators.edit_join import edit_distance_join
from wardclock.operators.lookup import lookup_join
from wardclock.operators.narrowing import match_by_token_blocking
from wardclock.schema import FIELD_WIDTHS
from wardclock.session import run_concurrently
from wardclock.sources.scratch import (
    materialize,
    materialize_if_large,
    materialize_with_metrics,
)

# Percentages of aliases and hospitals masked for the trial set, and of hospitals held out from training.
_HIDDEN_ALIASES = 40
_HIDDEN_HOSPITALS = 10
_HELD_OUT = 25

_CONTEXT_COLUMNS = ("oh_region", "peer_group")
_TOKEN_KINDS = [
    f"{form}_{scope}"
    for form in ("word", "pair", "initials")
    for scope in ("anywhere", "nearby")
]
_TOKEN_KINDS += ["narrowed", "ambiguous", "typo"]
_PROBE_COLUMNS = ("spelling", "in_trial", "setting", "hospital", "held_out")
_MAX_EDIT_DISTANCE = 2


def match_names(
    raw: DataFrame, aliases: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return every unlisted name in `raw` with its best `candidate` hospital and the match `probability`.

    `suggested_key` is set when the probability is at least `threshold`. Otherwise, the name is probably an unlisted
    hospital or not a hospital at all. `trial_precision`, `trial_recall` and `learnt` are the same on every row.
    `learnt` is false if the alias list is too short to train on, in which case probabilities are heuristic.
    """
    names = materialize(_build_name_profiles(raw, aliases))
    scored, is_trained = _score_candidates(_generate_candidates(names))
    best_matches = materialize(
        scored.groupBy("spelling", "in_trial")
        .agg(F.max(struct("probability", "candidate")).alias("best"))
        .select("spelling", "in_trial", "best.*")
        .withColumn(
            "suggested_key", when(col("probability") >= threshold, col("candidate"))
        )
    )
    metrics = _compute_precision_recall(
        _select_trial_names(names)
        .filter("held_out")
        .join(best_matches.filter("in_trial"), "spelling", "left")
    )
    return (
        names.filter("NOT listed")
        .join(best_matches.filter("NOT in_trial"), "spelling", "left")
        .withColumn("accuracy", metrics.scalar())
        .selectExpr(
            "spelling AS unlisted_name",
            "row_count",
            "candidate",
            "probability",
            "suggested_key",
            "accuracy.*",
        )
        .withColumn("learnt", lit(is_trained))
    )


def _build_name_profiles(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return all spellings with their most common `setting`, their `hospital` if listed, and masking and holdout flags."""

    def is_sampled(percent: int, column: str, seed: int) -> Column:
        return pmod(xxhash64(column, lit(seed)), 100) < percent

    spelling = col("spelling")
    hospital = col("hospital")
    name_counts = materialize_if_large(
        raw.groupBy("hospital_name", *_CONTEXT_COLUMNS).count()
    )
    spellings = all_spellings(name_counts, aliases).join(
        _most_common_attributes(name_counts), "spelling", "left"
    )
    chains = (
        resolve_chains(aliases)
        .join(aliases, "alias_key")
        .withColumnRenamed("alias_key", "spelling")
    )
    is_hidden_alias = (spelling != hospital) & is_sampled(
        _HIDDEN_ALIASES, "spelling", 3
    )
    # An alias that leads to a cycle has no final key, so fall back to the key assigned during cleaning.
    return (
        lookup_join(spellings, chains, "spelling")
        .withColumn(
            "hospital",
            when(col("listed"), coalesce("final_key", "canonical_key", spelling)),
        )
        .withColumn("hospital_hidden", is_sampled(_HIDDEN_HOSPITALS, "hospital", 1))
        .withColumn("held_out", is_sampled(_HELD_OUT, "hospital", 2))
        .withColumn(
            "hidden", hospital.isNotNull() & (col("hospital_hidden") | is_hidden_alias)
        )
        .drop("final_key", "canonical_key", "hops", "status")
    )


def _most_common_attributes(name_counts: DataFrame) -> DataFrame:
    """Return each spelling's most frequent region and peer group, padded or truncated to the dump's field widths."""
    setting = concat(
        *(
            rpad(lower(strip(name)), FIELD_WIDTHS[name], " ")
            for name in _CONTEXT_COLUMNS
        )
    )
    return (
        name_counts.groupBy(
            *alias_columns(spelling=normalise_name("hospital_name"), setting=setting)
        )
        .agg(*sum_columns("count"))
        .groupBy("spelling")
        .agg(max_by("setting", struct("count", "setting")).alias("setting"))
    )


def _select_trial_names(names: DataFrame) -> DataFrame:
    """Return the labelled trial set: masked names, plus each hospital's name with one character deleted."""
    typo_position = pmod(F.hash("spelling"), greatest(length("spelling"), lit(1))) + 1
    mistyped = names.filter("spelling = hospital").withColumn(
        "spelling", overlay("spelling", lit(""), typo_position, 1)
    )
    return names.filter("hidden").union(mistyped)


def _generate_candidates(names: DataFrame) -> DataFrame:
    """Return each name's candidate hospitals, with match counts per token kind and minimum edit distance features.

    Unlisted names are matched against the full list. Names `in_trial` are matched against its unmasked entries only.
    """
    trial_flags = when(col("hidden"), lit([False])).otherwise(lit([False, True]))
    references = names.filter("hospital IS NOT NULL").withColumn(
        "in_trial", explode(trial_flags)
    )
    probes = (
        names.filter("NOT listed")
        .union(_select_trial_names(names))
        .withColumn("in_trial", col("listed"))
    )
    # Each name explodes into dozens of token rows, so identify it by a hash to keep those rows small.
    probes = probes.withColumn("probe", xxhash64(*_PROBE_COLUMNS))
    reference_tokens = materialize(
        _extract_tokens(references).select(
            "clue", "kind", "spelling", "hospital", "in_trial"
        )
    )
    probe_tokens = materialize(
        _extract_tokens(probes).filter("form != 'initials'").select("probe", "clue")
    )

    entry = struct(
        *alias_columns(
            candidate="hospital", is_alias=col("spelling") != col("hospital")
        ),
        "kind",
        "spelling",
    )
    token_index = materialize(
        reference_tokens.groupBy("clue").agg(
            *alias_columns(owner=F.min(entry), last=F.max("hospital"))
        )
    )
    unique_token_matches = lookup_join(
        probe_tokens, token_index.filter("owner.candidate = last"), "clue", "inner"
    )
    shared_tokens = token_index.filter("owner.candidate != last").select("clue")
    shared_token_matches, typo_matches = run_concurrently(
        names.sparkSession,
        lambda: _match_by_tokens(
            *(
                lookup_join(df, shared_tokens, "clue", "left_semi")
                for df in (probe_tokens, reference_tokens)
            )
        ),
        lambda: _match_by_edit_distance(probes, references),
    )
    counts_by_kind = {kind: count_if(col("kind") == kind) for kind in _TOKEN_KINDS}
    return (
        unique_token_matches.selectExpr(
            "probe", "owner.candidate", "owner.kind", "owner.spelling AS known"
        )
        .unionByName(shared_token_matches)
        .unionByName(typo_matches)
        .groupBy("probe", "candidate")
        .agg(*alias_columns(**counts_by_kind, sharing_a_clue=collect_set("known")))
        .join(probes.select("probe", *_PROBE_COLUMNS).distinct(), "probe")
        .withColumn(
            "nearest", array_min(transform("sharing_a_clue", _edit_distance_features))
        )
        .selectExpr(
            "*",
            "nearest.*",
            "candidate = hospital AS is_right",
            "in_trial AND NOT held_out AS training",
        )
        .drop("probe", "sharing_a_clue", "nearest")
    )


def _match_by_tokens(probe_tokens: DataFrame, reference_tokens: DataFrame) -> DataFrame:
    """Match each probe to a candidate hospital by blocking on tokens that several hospitals share."""
    tokens = collect_set("clue").alias("tokens")
    entry = struct("hospital", "in_trial").alias("entry")
    probes = materialize(probe_tokens.groupBy("probe").agg(tokens))
    entries = materialize(reference_tokens.groupBy(entry).agg(tokens))
    kind_expr = "if(rivals = 0, 'narrowed', 'ambiguous') AS kind"
    matches = match_by_token_blocking(probes, entries)
    return matches.selectExpr(
        "probe", "entry.hospital AS candidate", kind_expr, "entry.hospital AS known"
    )


def _match_by_edit_distance(probes: DataFrame, references: DataFrame) -> DataFrame:
    """Match each probe to the nearest listed name within `_MAX_EDIT_DISTANCE` edits."""
    pairs = edit_distance_join(
        probes.select("spelling").distinct(),
        references.select("spelling").distinct(),
        _MAX_EDIT_DISTANCE,
    )
    return (
        pairs.withColumnRenamed("probe", "spelling")
        .join(
            references.selectExpr(
                "spelling AS known", "hospital AS candidate", "in_trial"
            ),
            "known",
        )
        .join(probes, ["spelling", "in_trial"])
        .groupBy("probe")
        .agg(F.min(struct("edits", "known", "candidate")).alias("nearest"))
        .selectExpr("probe", "nearest.candidate", "'typo' AS kind", "nearest.known")
    )


def _edit_distance_features(listed: Column) -> Column:
    """Return edit distance features. `inner_edits` excludes the length difference, so truncation or extension scores 0."""
    edits = levenshtein("spelling", listed)
    return struct(
        *alias_columns(
            inner_edits=edits - F.abs(length("spelling") - length(listed)), edits=edits
        )
    )


def _extract_tokens(names: DataFrame) -> DataFrame:
    """Return one row per name and token, with its `kind`. `clue` is the hash of the token text, scope and `in_trial`."""
    words = col("words")
    tokens_by_form = {
        "word": words,
        "pair": array_compact(
            transform(words, lambda word, i: concat(word, lit(" "), get(words, i + 1)))
        ),
        "initials": array(
            array_join(regexp_extract_all("spelling", lit(r"(?:^| )(\p{L})")), "")
        ),
    }
    return (
        names.withColumn(
            "words", regexp_extract_all("spelling", lit(r"([\p{L}\p{M}\p{N}]+)"))
        )
        .unpivot(names.columns, alias_columns(**tokens_by_form), "form", "texts")
        .withColumn("text", explode(array_distinct("texts")))
        .selectExpr(
            "*", "stack(2, 'anywhere', '', 'nearby', setting) AS (reach, scope)"
        )
        .filter("scope IS NOT NULL")
        .withColumns(
            {
                "kind": concat_ws("_", "form", "reach"),
                "clue": xxhash64("text", "scope", "in_trial"),
            }
        )
    )


def _score_candidates(candidates: DataFrame) -> tuple[DataFrame, bool]:
    """Return the candidates with a match `probability`, and whether it came from a trained model."""
    is_training = col("training")
    is_match = col("is_right")
    candidates, class_counts = materialize_with_metrics(
        candidates,
        right=count_if(is_training & is_match),
        wrong=count_if(is_training & ~is_match),
    )
    if not all(class_counts.values()):
        # The list is too short to provide both classes. Use a noisy-OR heuristic over the strong signals instead.
        mismatch_probability = F.pow(
            0.4, expr("pair_anywhere + initials_nearby + typo")
        ) * F.pow(0.7, "word_nearby")
        return candidates.withColumn("probability", 1 - mismatch_probability), False
    features = [*map(log1p, [*_TOKEN_KINDS, "edits", "inner_edits"]), isnull("setting")]
    return (
        with_probability(
            candidates, candidates.filter(is_training), features, is_match
        ),
        True,
    )


def _compute_precision_recall(predictions: DataFrame) -> DataFrame:
    true_positives = count_if(col("suggested_key") == col("hospital"))
    precision = try_divide(true_positives, count("suggested_key"))
    recall = try_divide(true_positives, count_if(~col("hospital_hidden")))
    return predictions.select(
        struct(*alias_columns(trial_precision=precision, trial_recall=recall))
    )
