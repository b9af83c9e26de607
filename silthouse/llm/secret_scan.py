"""Detect and redact credentials row by row, using only built-in Spark functions and no shuffle.

Three regex patterns detect secrets with a known format. Other secrets are detected by entropy:
every long run of a character class is a candidate, and is flagged if any of its windows has high
Shannon entropy and it does not match the allow list.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretPattern:
    """A regex detector for secrets with a known format.

    Flags leftmost, non-overlapping matches whose ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy detector for runs of characters from ``alphabet``.

    A run is flagged if any ``window`` has at least ``min_bits`` of entropy per character. A run
    shorter than ``window`` is scored as one window if it has at least ``min_length`` characters.
    Its threshold scales with the logarithm of its length, which is an upper bound on its entropy.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    min_length: int = 20

    @property
    def pattern(self) -> str:
        char_class = (
            "[" + "".join(f"\\x{ord(char):02x}" for char in self.alphabet) + "]"
        )
        return f"(?<!{char_class}){char_class}{{{min(self.min_length, self.window)},}}+"


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)
# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, window=24, min_bits=3.1),
    CharacterClass(
        "entropy_base32", ascii_uppercase + "234567", window=24, min_bits=3.7
    ),
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=24, min_bits=4.0
    ),
)
# Candidates containing a match for any of these patterns are ignored, regardless of entropy.
ALLOW_LIST = (
    # Words and numbers, as in names, paths and long compounds.
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z0-9])|[0-9]++(?![A-Za-z])|[+/_-][A-Za-z]?\b|[+/_-])++$",
    # UUIDs.
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Placeholders and alphabets.
    r"(?i)example|placeholder|changeme|abcdefgh|0123456789",
)
REDACTED = "[REDACTED]"

_SPANS_TYPE = "array<struct<start:int,precedence:int,end:int,kind:string>>"
_SCAN_BLOCK = 256


def find_secrets(
    text: Column | str,
    forms: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all secret spans: ``start`` and ``end`` (exclusive) in code points, and ``kind``.

    Spans are sorted by start, then by detector order, and spans of different kinds may overlap.
    The allow list applies only to the character classes. Null or empty text has no spans. The
    result depends only on the text, so duplicate rows get identical results.
    """
    detectors = [(pattern, partial(_is_long_enough, pattern)) for pattern in forms]
    detectors += [
        (char_class, partial(_is_high_entropy, char_class, allow_list))
        for char_class in classes
    ]
    span_arrays = [
        _find_match_spans(text, detector.kind, precedence, detector.pattern, predicate)
        for precedence, (detector, predicate) in enumerate(detectors)
    ]
    sorted_spans = F.sort_array(F.concat(F.array().cast(_SPANS_TYPE), *span_arrays))
    return F.transform(sorted_spans, lambda span: span.dropFields("precedence"))


def redact(text: Column | str, spans: Column, marker: str = REDACTED) -> Column:
    """Replace each group of overlapping spans with a single marker. Null text stays null."""
    text = F.col(text) if isinstance(text, str) else text

    def replace_spans(spans: Column, utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            code_units = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(
                F.concat(F.lit("\ufeff".encode("utf-32-be")), code_units), "UTF-32"
            )

        def build_segment(span: Column, i: Column) -> Column:
            starts_group = span["start"] >= max_ends[i]
            return F.when(
                starts_group,
                F.concat(slice_text(max_ends[i], span["start"]), F.lit(marker)),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    def apply_redaction(spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not have to scan the text from the start.
        utf32_bytes = F.encode(F.make_valid_utf8(text), "UTF-32")
        redacted = _let(
            partial(replace_spans, spans),
            utf32_bytes,
            _prefix_scan(spans["end"], F.greatest),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return _let(apply_redaction, spans)


def peak_entropy(
    candidate: Column | str, alphabet: str, window: int, min_length: int | None = None
) -> Column:
    """Return the maximum sliding-window entropy (bits per character) of a string over ``alphabet``.

    For character counts ``c`` in a window of size ``w``, the entropy is
    ``log2(w) - sum(c * log2(c)) / w``. Each step changes two counts, so the sum is updated
    incrementally. A string shorter than the window is scored as a whole if ``min_length`` is set
    and the string is at least that long; otherwise the result is null.
    """
    required_length = window if min_length is None else max(1, min(min_length, window))
    entropy_terms = F.lit(
        [count * math.log2(count or 1) for count in range(window + 1)]
    )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        counts = state["counts"]
        old_count = state["counts"][symbol]
        before = F.slice(counts, 1, symbol)
        after = F.slice(counts, symbol + 2, len(alphabet))
        return F.struct(
            F.concat(before, F.array(old_count + delta), after).alias("counts"),
            (
                state["total"]
                - entropy_terms[old_count]
                + entropy_terms[old_count + delta]
            ).alias("total"),
            state["least"].alias("least"),
        )

    def scan_windows(symbols: Column) -> Column:
        def advance_window(state: Column, position: Column) -> Column:
            is_full = position >= window
            with_min = state.withField("least", F.least(state["least"], state["total"]))
            without_oldest = _let(
                lambda s: update_count(s, symbols[position - window], -1), with_min
            )
            add_symbol = partial(update_count, symbol=symbols[position], delta=1)
            return _let(add_symbol, F.when(is_full, without_oldest).otherwise(state))

        def finish(state: Column) -> Column:
            width = F.least(F.size(symbols), F.lit(window))
            return F.log2(width) - F.least(state["least"], state["total"]) / width

        initial = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0.0), F.lit(math.inf)
        )
        initial = initial.cast("struct<counts:array<int>,total:double,least:double>")
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial, advance_window, finish
        )

    symbols = F.transform(
        F.split(candidate, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return F.when(F.length(candidate) >= required_length, _let(scan_windows, symbols))


def _is_long_enough(detector: SecretPattern, match: Column) -> Column:
    return (
        F.length(F.regexp_extract(match, detector.pattern, detector.group))
        >= detector.min_length
    )


def _is_high_entropy(
    kind: CharacterClass, allow_list: Sequence[str], candidate: Column
) -> Column:
    is_allowed = candidate.rlike(
        "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
    )
    entropy = peak_entropy(candidate, kind.alphabet, kind.window, kind.min_length)
    scale = F.log(float(kind.window), F.least(F.length(candidate), F.lit(kind.window)))
    return F.when(is_allowed, False).otherwise(entropy >= kind.min_bits * scale)


def _find_match_spans(
    text: Column,
    kind: str,
    precedence: int,
    pattern: str,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return the spans of matches that satisfy ``predicate``.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            end = ends[i + 1]
            span = F.struct(end - F.length(match), F.lit(precedence), end, F.lit(kind))
            return F.when(predicate(match), span)

        return F.array_compact(F.transform(matches, build_span)).cast(_SPANS_TYPE)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = _let(partial(build_spans, matches), _prefix_scan(lengths, add))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return _let(locate_matches, F.regexp_extract_all(text, F.lit(pattern), 0))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return zero followed by the running aggregate of an integer array.

    Values are processed in blocks to limit array copying.
    """

    def append(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def scan(values: Column) -> Column:
        def scan_block(acc: Column, block_start: Column) -> Column:
            carry = F.slice(acc, -1, 1)
            block = F.aggregate(
                F.slice(values, block_start, _SCAN_BLOCK), carry, append
            )
            return F.concat(acc, F.slice(block, 2, _SCAN_BLOCK))

        block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_BLOCK))
        return F.aggregate(block_starts, F.array(F.lit(0)), scan_block)

    return _let(scan, values)


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Evaluate ``values`` once and bind them as the arguments of ``body``.

    Inside a lambda, Spark would otherwise re-evaluate an expression at every reference.
    """
    names = [f"value{i}" for i in range(len(values))]
    bindings = F.struct(
        *[value.alias(name) for value, name in zip(values, names, strict=True)]
    )
    return F.transform(
        F.array(bindings), lambda row: body(*[row[name] for name in names])
    )[0]
