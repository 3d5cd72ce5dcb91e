"""Find and redact credentials in text using only Spark SQL functions.

Regular expressions match well-known formats. Randomness tests detect keys in any other format:

1. Each long token is assigned the smallest alphabet that covers it, such as hex or base64.
2. Its characters must appear uniform and independent over that alphabet under chi-squared, runs
   and serial-correlation tests.
3. These tests have too little power to reject short words, so the token must also show evidence
   *against* being ordinary text: fewer repeated characters and more character class transitions.
4. The Benjamini-Hochberg procedure sets corpus-wide evidence thresholds, stratified by encoding and
   length bucket. The threshold is high where most tokens are words and low where most are keys.
"""

import re
import string
from collections import defaultdict
from itertools import accumulate
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.frames import aggregate, assign, project
from riskloom.functions.sql import any_of, case, literal, evaluate_once, struct
from riskloom.llm.corpus import select_texts


class SecretPattern(NamedTuple):
    """A regex, prefilter substrings (every match contains one), and a minimum length for one capture group."""

    pattern: str
    signs: tuple[str, ...] = ("",)
    group: int = 0
    least: int = 0


SECRET_PATTERNS = {
    "assign": SecretPattern(
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        signs=(":", "="),
        group=2,
        least=8,
    ),
    "access": SecretPattern("AKIA[A-Z0-9]{12,}", signs=("AKIA",)),
    "hex": SecretPattern("[0-9a-f]{32,}"),
}
RANDOM = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM)

# Character classes of the encodings, smallest alphabet first.
ENCODINGS = {
    "decimal": "0-9",
    "hex": "0-9a-f",
    "upper_hex": "0-9A-F",
    "letters": "a-z",
    "capitals": "A-Z",
    "base32": "A-Z2-7",
    "base36": "0-9a-z",
    "upper_base36": "0-9A-Z",
    "base62": "0-9A-Za-z",
    "base64": "0-9A-Za-z+/",
    "base64url": "0-9A-Za-z_-",
}

_TOKEN_PATTERN = SecretPattern("(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{16,}+")
_ALPHABETS = {
    name: "".join(re.findall(f"[{char_class}]", string.printable))
    for name, char_class in ENCODINGS.items()
}

# About 1 in 1,000 truly random tokens exceeds this z-score in one of the three tests.
_NON_RANDOM_Z_THRESHOLD = 3.7
# Null model for ordinary text: the excess probability, over uniform text, that two characters are equal,
# and the rate at which a character starts a new word or number within an identifier.
_TEXT_COINCIDENCE_RATE = 0.03
_TEXT_TRANSITION_RATE = 0.2
# Evidence z-scores are binned to bound the size of the histogram used to compute thresholds.
_BINS_PER_UNIT = 20
_MAX_BIN = 8 * _BINS_PER_UNIT
_SCAN_BLOCK = 256
_PAGE = 4096


def randomness_tests(token: str) -> str:
    """Build SQL for a token's ``encoding``, its three randomness z-scores and its ``evidence`` score.

    All are null for a token that no encoding covers.
    """
    encoding_cases = [
        (f"{token} RLIKE {literal(f'^[{char_class}]++$')}", literal(name))
        for name, char_class in ENCODINGS.items()
    ]
    sum_adjacent = (
        "aggregate(sequence(1, int(n) - 1), 0D, (total, i) -> total + {})".format
    )
    return _let(
        encoding=case(encoding_cases),
        alphabet=f"try_element_at({literal(_ALPHABETS)}, encoding)",
        n=f"double(length({token}))",
        k="double(length(alphabet))",
        centred=f"transform(split({token}, ''), c -> instr(alphabet, c) - (k + 1) / 2)",
        squares=f"aggregate(split(alphabet, ''), 0D, (total, c) -> total + pow(n - length(replace({token}, c)), 2))",
        result=struct(
            {
                "encoding": "encoding",
                # Chi-squared with k - 1 degrees of freedom, converted to a z-score by the Wilson-Hilferty transform.
                "uniformity": "(cbrt((k * squares / n - n) / (k - 1)) - 1 + 2 / (9 * (k - 1))) * sqrt(4.5D * (k - 1))",
                "runs": f"{sum_adjacent('sign(centred[i] * centred[i - 1])')} / sqrt(n - 1)",
                "serial": f"{sum_adjacent('centred[i] * centred[i - 1]')} * 12 / (k * k - 1) / sqrt(n - 1)",
                "evidence": _evidence_score(token),
            }
        ),
    )


def discovery_thresholds(
    documents: DataFrame, false_discovery_rate: float = 0.01
) -> dict[str, int]:
    """Return the lowest significant evidence bin for each stratum, omitting strata with no discoveries.

    A single scan counts all long tokens by stratum and evidence bin; only that histogram is collected.
    """
    tokens = project(
        select_texts(documents, []),
        [],
        {"token": f"explode({_extract_matches(_TOKEN_PATTERN)})"},
    )
    binned_tokens = (
        project(tokens, [], {"grade": evaluate_once(_bin_token("token"))})
        .select("grade.*")
        .filter("stratum IS NOT NULL")
    )
    histograms = defaultdict(dict)
    for stratum, bin_index, count in aggregate(
        binned_tokens, ["stratum", "cell"], {"tokens": "count(*)"}
    ).collect():
        histograms[stratum][bin_index] = count

    thresholds = {}
    for stratum, counts in histograms.items():
        bins = sorted(counts, reverse=True)
        n_tests = sum(counts.values())
        for bin_index, rank in zip(
            bins, accumulate(counts[bin_index] for bin_index in bins), strict=True
        ):
            if (
                bin_index
                and NormalDist().cdf(-bin_index / _BINS_PER_UNIT)
                <= false_discovery_rate * rank / n_tests
            ):
                thresholds[stratum] = bin_index
    return thresholds


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return ``(doc_id, spans)`` for every input row, including duplicates. Null or empty texts have no spans.

    A span is ``(start, rank, end, kind)``, with zero-based, end-exclusive code point offsets. Spans are
    sorted by start and then by ``rank``, the index of their kind in :data:`SECRET_KINDS`. A pattern's
    span covers its whole match. Spans of different kinds may overlap.
    """
    spans = _secret_spans(discovery_thresholds(documents, false_discovery_rate))
    return project(select_texts(documents), ["doc_id"], {"spans": evaluate_once(spans)})


def redact_secrets(
    documents: DataFrame,
    placeholder: str = "[SECRET]",
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Replace each run of overlapping or adjacent secret spans in ``text`` with the placeholder.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    spans = _secret_spans(discovery_thresholds(documents, false_discovery_rate))
    # Offsets are in code points, so substr() scans from the start of its string. Paging keeps that scan short.
    pages = f"transform(sequence(done[i] div {_PAGE}, s.start div {_PAGE}), p -> get(pages, int(p)))"
    gap = f"substr(array_join({pages}, ''), done[i] % {_PAGE} + 1, s.start - done[i])"
    replacement = (
        f"if(i > 0 AND s.start <= done[i], '', {gap} || {literal(placeholder)})"
    )
    redacted = _let(
        pages=f"regexp_extract_all(text, '(?s).{{1,{_PAGE}}}+', 0)",
        done=f"array_prepend({_prefix_scan('transform(found, s -> s.end)', 'greatest({}, {})')}, 0)",
        result=f"array_join(transform(found, (s, i) -> {replacement}), '') || substr(text, element_at(done, -1) + 1)",
    )
    cleaned = _let(found=spans, result=f"if(size(found) > 0, {redacted}, text)")
    return assign(
        assign(documents, {"text": "make_valid_utf8(string(text))"}), {"text": cleaned}
    )


def _secret_spans(thresholds: dict[str, int]) -> str:
    detectors = {
        kind: (spec, _is_long_enough(spec)) for kind, spec in SECRET_PATTERNS.items()
    }
    if thresholds:
        is_significant = (
            f"grade.cell >= try_element_at({literal(thresholds)}, grade.stratum)"
        )
        detectors[RANDOM] = _TOKEN_PATTERN, _let(
            grade=_bin_token("matched"), result=is_significant
        )
    span_exprs = [
        _match_spans(kind, spec, condition)
        for kind, (spec, condition) in detectors.items()
    ]
    return f"sort_array(concat({', '.join(span_exprs)}))"


def _extract_matches(spec: SecretPattern) -> str:
    prefilter = any_of(
        f"contains(text, {literal(substring)})" for substring in spec.signs
    )
    return f"if({prefilter}, regexp_extract_all(text, {literal(spec.pattern)}, 0), array())"


def _is_long_enough(spec: SecretPattern) -> str:
    return f"length(regexp_extract(matched, {literal(spec.pattern)}, {spec.group})) >= {spec.least}"


def _match_spans(kind: str, spec: SecretPattern, condition: str) -> str:
    """Build SQL for the spans of matches that meet the condition. Offsets are prefix sums of match and gap lengths."""
    span = struct(
        {
            "start": "stop - length(matched)",
            "rank": str(SECRET_KINDS.index(kind)),
            "end": "stop",
            "kind": literal(kind),
        }
    )
    spans = _let(
        gaps=f"split(text, {literal(spec.pattern)})",
        stops=_prefix_scan(
            "transform(matches, (m, i) -> length(gaps[i]) + length(m))", "{} + {}"
        ),
        result=f"filter(zip_with(matches, stops, (matched, stop) -> {span}), (s, i) -> met[i])",
    )
    return _let(
        matches=_extract_matches(spec),
        met=f"transform(matches, matched -> {condition})",
        result=f"if(array_contains(met, true), {spans}, array())",
    )


def _bin_token(token: str) -> str:
    """Build SQL for a token's stratum and evidence bin. The bin is 0 if the token fails any randomness test."""
    is_random = f"greatest(abs(z.uniformity), abs(z.runs), abs(z.serial)) < {_NON_RANDOM_Z_THRESHOLD}"
    bin_index = f"if({is_random}, least(greatest(floor(z.evidence * {_BINS_PER_UNIT}), 0), {_MAX_BIN}), 0)"
    stratum = f"z.encoding || ':' || floor(2 * log2(length({token})))"
    return _let(
        z=randomness_tests(token),
        result=struct({"stratum": stratum, "cell": bin_index}),
    )


def _evidence_score(token: str) -> str:
    """Build SQL for a z-score that is approximately standard normal, or lower, for words and identifiers."""
    # Pairs of equal characters overlap in triples; that variance term assumes the letter frequencies of prose.
    variance = (
        "n * (n - 1) * (chance * (1 - chance) / 2 + (n - 2) * chance * chance / 4)"
    )
    n_segments = f"regexp_count({token}, '[A-Z]?[a-z]+|[A-Z]+|[0-9]+')"
    return _let(
        chance=f"1 / k + {literal(_TEXT_COINCIDENCE_RATE)}",
        evenness=f"(chance * n * (n - 1) - (squares - n)) / 2 / sqrt({variance})",
        rate=literal(_TEXT_TRANSITION_RATE),
        changes=f"({n_segments} - 1 - rate * (n - 1)) / sqrt(rate * (1 - rate) * (n - 1))",
        result="if(encoding IN ('decimal', 'letters', 'capitals'), evenness, (evenness + changes) / sqrt(2))",
    )


def _prefix_scan(array_expr: str, combine_template: str) -> str:
    """Build SQL for a prefix scan of a non-empty array of non-negative integers.

    The scan runs in blocks because each append copies the array.
    """

    def scan(values: str) -> str:
        total = combine_template.format("coalesce(try_element_at(totals, -1), 0)", "x")
        return f"aggregate({values}, cast(array() AS array<int>), (totals, x) -> array_append(totals, {total}))"

    block = f"transform(sequence(origin, least(origin + {_SCAN_BLOCK}, size(numbers)) - 1), j -> numbers[j])"
    with_carry = combine_template.format("coalesce(get(carried, b - 1), 0)", "x")
    return _let(
        numbers=array_expr,
        blocks=f"transform(sequence(0, size(numbers) - 1, {_SCAN_BLOCK}), origin -> {scan(block)})",
        carried=scan("transform(blocks, block -> element_at(block, -1))"),
        result=f"flatten(transform(blocks, (block, b) -> transform(block, x -> {with_carry})))",
    )


def _let(result: str, **bindings: str) -> str:
    """Wrap ``result`` in SQL let-bindings, each evaluated once and visible to later bindings."""
    for name, expr in reversed(bindings.items()):
        result = f"transform(array({expr}), {name} -> {result})[0]"
    return result
