"""PII detection and redaction using regex matching, checksum validation and context-word scoring.

All logic is built from per-row column expressions, so there is no shuffle and no Python runs on executors.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
)

from tagtide.llm.expressions import (
    extract_matches,
    bind,
    prefix_scan,
    text_or_empty,
    total,
)

MIN_SCORE = 0.5

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SUPPORT, _DOUBT = 0.35, 0.25


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Every match of ``pattern`` must contain a character from ``signs``. A match that passes the ``confirm``
    validator starts at ``score``, which is raised by a nearby ``support`` word and lowered by a ``doubt`` word.
    A ``fallback`` span is reported only if no other span covers it.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] | None = None
    support: str = ""
    doubt: str = ""
    signs: str = "0-9"
    fallback: bool = False


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def is_card_number(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_value(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    def is_valid(digits: Column) -> Column:
        checksum = total(transform(split(reverse(digits), ""), luhn_value))
        return length(digits).between(13, 19) & (checksum % 10 == 0)

    return bind(_extract_digits(match), is_valid)


def is_iban(match: Column) -> Column:
    """Check for 15 to 34 characters and a mod-97 checksum of 1 (first four characters moved to the end, A = 10)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    def is_valid(iban: Column) -> Column:
        rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
        return length(iban).between(15, 34) & (
            aggregate(split(rotated, ""), lit(0), update_remainder) == 1
        )

    return bind(replace(match, lit(" ")), is_valid)


def _is_ipv4(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


def _has_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex cvv expires karte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone call mobile cell fax telefon téléphone teléfono"
)
_ITEM_CONTEXT_WORDS = "order invoice serial tracking isbn sku part"

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very long runs.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        support="email mail contact write courriel correo",
        signs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.75,
        confirm=_is_ipv4,
        support="ip address host server client login",
        doubt="version release build section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        is_card_number,
        _CARD_CONTEXT_WORDS,
        _ITEM_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        _is_phone,
        _PHONE_CONTEXT_WORDS,
        _ITEM_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        score=0.85,
        confirm=is_iban,
        support="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "ipv6",
        r"(?i)(?<![\w:])(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}"
        r"|(?:[0-9a-f]{1,4}:){2,6}(?::[0-9a-f]{1,4}){1,5})(?![\w:])",
        score=0.6,
        support="ip ipv6 address host server client login",
        doubt="fingerprint checksum",
        signs=":",
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.3,
        confirm=_is_valid_ssn,
        support="ssn social security taxpayer",
        doubt=_ITEM_CONTEXT_WORDS,
    ),
    Recognizer(
        "credential",
        r"(?<![\w-])[\w-]{24,}+",
        score=0.2,
        confirm=_has_letters_and_digits,
        support="token key apikey secret password bearer",
        doubt="commit checksum hash",
    ),
    # Fallbacks for adjacent numbers, where the greedy patterns above match too much and then fail validation.
    Recognizer(
        "embedded_card",
        r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?!\w)",
        score=0.6,
        confirm=is_card_number,
        support=_CARD_CONTEXT_WORDS,
        doubt=_ITEM_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "area_phone",
        r"(?:\+[0-9]{1,3}\x20?)?\([0-9]{3}\)\x20?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        score=0.6,
        support=_PHONE_CONTEXT_WORDS,
        doubt=_ITEM_CONTEXT_WORDS,
        fallback=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w.-])[0-9]{2,5}(?:[\x20./-][0-9]{2,8}){1,4}(?![\w-])",
        score=0.2,
        confirm=_is_phone,
        support=_PHONE_CONTEXT_WORDS,
        doubt=_ITEM_CONTEXT_WORDS,
        fallback=True,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: the ``(kind, start, end, score)`` of each PII match in ``text``, ordered by start.

    Offsets are 0-based code point positions, and ``end`` is exclusive. Matches of one kind are leftmost and
    non-overlapping, and substrings of a match that fails validation are not retried. Null and empty texts have
    no spans. Rows are processed independently, including duplicates. Other columns pass through, but an
    existing ``spans`` column is overwritten.
    """
    return docs.withColumn(
        "spans", _detect_spans(text_or_empty(), recognizers, min_score)
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``, leaving everything else unchanged.

    Overlapping spans are merged and use the placeholder of the first. Null text stays null.
    """
    text = col("text")

    def redact_spans(spans: Column) -> Column:
        redacted = bind(split(text, ""), lambda chars: _mask_spans(chars, spans))
        return when(size(spans) > 0, redacted).otherwise(text)

    return docs.withColumn(
        "text",
        bind(_detect_spans(text_or_empty(), recognizers, min_score), redact_spans),
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    prefilter_chars = "".join(sorted({recognizer.signs for recognizer in recognizers}))
    fallback_kinds = [
        recognizer.kind for recognizer in recognizers if recognizer.fallback
    ]
    candidates = concat(
        *(_find_validated_spans(text, recognizer) for recognizer in recognizers)
    )
    accepted = F.filter(candidates, lambda span: span.score >= min_score)
    return when(
        text.rlike(f"[{prefilter_chars}]"),
        _sort_and_filter_spans(accepted, fallback_kinds),
    ).otherwise(array().cast(_SPANS_SCHEMA))


def _find_validated_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return one span per match, null if it fails validation. Offsets are prefix sums of gap and match lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return (
                when(recognizer.confirm(matches[i]), span)
                if recognizer.confirm
                else span
            )

        segment_lengths = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(prefix_scan(segment_lengths, operator.add), build_span)

    def to_spans(matches: Column) -> Column:
        spans = bind(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_SCHEMA))

    return bind(extract_matches(text, recognizer.pattern), to_spans)


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(_CHARS_BEFORE)), left(after, lit(_CHARS_AFTER))
    )
    score = lit(recognizer.score)
    for words, adjustment in (
        (recognizer.support, _SUPPORT),
        (recognizer.doubt, -_DOUBT),
    ):
        if words:
            context_pattern = (
                r"(?iu)(?<!\p{L})(?:" + "|".join(words.split()) + r")(?!\p{L})"
            )
            score += when(context.rlike(context_pattern), adjustment).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 2)


def _sort_and_filter_spans(spans: Column, fallback_kinds: Sequence[str]) -> Column:
    """Sort spans by start, longest first, and drop fallback spans covered by another span."""

    def with_sort_key(span: Column) -> Column:
        sort_key = array(
            span.start, -span.end, span.kind.isin(*fallback_kinds).cast("int")
        )
        return struct(sort_key.alias("key"), span.alias("span"))

    def drop_covered(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: ~span.kind.isin(*fallback_kinds) | (span.end > max_ends[i]),
        )

    return bind(
        sort_array(transform(spans, with_sort_key))["span"],
        lambda sorted_spans: bind(
            _running_max_end(sorted_spans),
            lambda max_ends: drop_covered(sorted_spans, max_ends),
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return an array whose element i is the maximum end offset of the first i spans."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _mask_spans(chars: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Array slices cost O(length); substrings would cost O(offset + length)."""

    def slice_text(start: Column, end: Column) -> Column:
        return array_join(F.slice(chars, start + 1, end - start), "")

    def build_masked_text(max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= max_ends[i],
                concat(slice_text(max_ends[i], span.start), placeholder),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    return bind(_running_max_end(spans), build_masked_text)
