"""Statistical tests, as Spark expressions, of whether a token was drawn uniformly at random from its alphabet.

They distinguish generated keys from words, names and paths. The tests follow Knuth, "The Art of Computer
Programming", volume 2, section 3.3, with normal approximations of their distributions.
"""

import math
import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_remove,
    cbrt,
    coalesce,
    create_map,
    exp,
    floor,
    greatest,
    instr,
    least,
    lit,
    sequence,
    sort_array,
    sqrt,
    substring,
    transform,
    when,
)

from wardclock.llm.arrays import let, total

_LETTERS_AND_DIGITS = string.ascii_uppercase + string.ascii_lowercase + string.digits

# Alphabets used to encode keys, smallest first. Each has an even number of symbols.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _LETTERS_AND_DIGITS,
    "base64": _LETTERS_AND_DIGITS + "+/",
    "base64url": _LETTERS_AND_DIGITS + "-_",
}

_MIN_EXPECTED_PER_CELL = 4
# Coefficients of formula 7.1.26 in Abramowitz and Stegun, "Handbook of Mathematical Functions", from degree 1 up.
_ERFC_SCALE = 0.3275911
_ERFC_TERMS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def infer_encoding(token: Column) -> Column:
    """Return the name of the smallest matching entry in `ALPHABETS`, or null. To match, a token must use only that
    alphabet and, like nearly all random tokens, contain a digit and a letter of each case in the alphabet.
    """

    def match_alphabet(name: str, alphabet: str) -> Column:
        char_classes = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
        lookaheads = "".join(
            f"(?=.*[{char_class}])"
            for char_class in char_classes
            if set(char_class) & set(alphabet)
        )
        return when(token.rlike(rf"\A(?=[\Q{alphabet}\E]*+\z){lookaheads}"), name)

    return coalesce(
        *(match_alphabet(name, alphabet) for name, alphabet in ALPHABETS.items())
    )


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the p-value for the null hypothesis that the token is random, combining three tests by Simes's method."""
    alphabet = create_map(
        *(lit(text) for entry in ALPHABETS.items() for text in entry)
    )[encoding]

    def combine_tests(symbols: Column, size: Column) -> Column:
        z_scores = array(
            *(
                test(symbols, size)
                for test in (uniformity_score, runs_score, serial_correlation_score)
            )
        )
        sorted_p_values = sort_array(
            transform(z_scores, lambda z_score: two_sided_p_value(z_score))
        )
        return array_min(
            transform(sorted_p_values, lambda p_value, rank: p_value * 3 / (rank + 1))
        )

    # Index bytes by position so that a multi-megabyte token is never materialized as one string per character.
    def compute_p_value(token_bytes: Column, chars: Column) -> Column:
        positions = sequence(lit(1), F.length(token_bytes))
        symbols = transform(
            positions,
            lambda pos: instr(chars, substring(token_bytes, pos, 1).cast("string")) - 1,
        )
        return let(
            symbols,
            lambda values: let(
                F.length(chars), lambda size: combine_tests(values, size)
            ),
        )

    return let(
        token.cast("binary"),
        lambda token_bytes: let(
            alphabet, lambda chars: compute_p_value(token_bytes, chars)
        ),
    )


def uniformity_score(symbols: Column, size: Column) -> Column:
    """Return Pearson's chi-squared statistic for symbols in [0, `size`) as a z-score (Wilson-Hilferty transform).

    Short tokens have too few samples for one bin per symbol, so adjacent symbols share a bin. The score is
    clipped at zero, so only non-uniformity counts as evidence.
    """
    length = F.size(symbols)

    def count_symbol(symbol: Column) -> Column:
        return length - F.size(array_remove(symbols, symbol.cast("int")))

    def compute_z_score(n_bins: Column) -> Column:
        def chi_squared_term(bin_index: Column) -> Column:
            start = floor(bin_index * size / n_bins)
            end = floor((bin_index + 1) * size / n_bins)
            observed = total(transform(sequence(start, end - 1), count_symbol))
            expected = length * (end - start) / size
            return F.pow(observed - expected, 2) / expected

        chi_squared = total(transform(sequence(lit(0), n_bins - 1), chi_squared_term))
        variance = 2 / (9 * (n_bins - 1))
        return greatest(
            (cbrt(chi_squared / (n_bins - 1)) - 1 + variance) / sqrt(variance), lit(0.0)
        )

    return let(
        greatest(least(size, floor(length / _MIN_EXPECTED_PER_CELL)), lit(2)),
        compute_z_score,
    )


def runs_score(symbols: Column, size: Column) -> Column:
    """Return the runs test z-score over the alphabet's two halves. Random symbols switch halves 50% of the time."""
    transitions = _sum_adjacent_pairs(
        symbols,
        lambda left, right: ((2 * left < size) != (2 * right < size)).cast("int"),
    )
    return (2 * transitions - (F.size(symbols) - 1)) / sqrt(F.size(symbols) - 1)


def serial_correlation_score(symbols: Column, size: Column) -> Column:
    """Return the lag-1 autocorrelation of the symbols as a z-score."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    product_sum = _sum_adjacent_pairs(
        symbols, lambda left, right: (left - mean) * (right - mean)
    )
    return product_sum / variance / sqrt(F.size(symbols) - 1)


def two_sided_p_value(z_score: Column) -> Column:
    """Return the two-sided p-value of a z-score under the standard normal distribution."""
    x = F.abs(z_score) / math.sqrt(2)
    terms = (
        coefficient * F.pow(1 + _ERFC_SCALE * x, -degree)
        for degree, coefficient in enumerate(_ERFC_TERMS, 1)
    )
    return least(sum(terms) * exp(-x * x), lit(1.0))


def filter_random_tokens(tokens: Column, false_discovery_rate: float) -> Column:
    """Filter an array of (start, end, p_value) tokens to those for which randomness is not rejected.

    The expected fraction of dropped tokens that are actually random is at most `false_discovery_rate`. This is
    the weighted Benjamini-Hochberg procedure of Genovese et al., "False Discovery Control with p-Value Weighting"
    (2006). Weights are inversely proportional to length: non-randomness in a long token is detectable at any
    significance level, so short tokens get most of the error budget.
    """

    def inverse_length(token: Column) -> Column:
        return 1 / (token["end"] - token["start"])

    def apply_benjamini_hochberg(candidates: Column, total_weight: Column) -> Column:
        def weighted_p_value(token: Column) -> Column:
            return token["p_value"] * total_weight / inverse_length(token)

        sorted_p_values = sort_array(transform(candidates, weighted_p_value))
        significant = F.filter(
            sorted_p_values,
            lambda p_value, rank: p_value <= (rank + 1) * false_discovery_rate,
        )
        cutoff = coalesce(array_max(significant), lit(-1.0))
        return let(
            cutoff,
            lambda threshold: F.filter(
                candidates, lambda token: weighted_p_value(token) > threshold
            ),
        )

    return let(
        tokens,
        lambda candidates: let(
            total(transform(candidates, inverse_length)),
            lambda total_weight: apply_benjamini_hochberg(candidates, total_weight),
        ),
    )


def _sum_adjacent_pairs(
    symbols: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    indices = sequence(lit(1), F.size(symbols) - 1)
    return aggregate(
        indices, lit(0.0), lambda acc, i: acc + pair_fn(symbols[i - 1], symbols[i])
    )
