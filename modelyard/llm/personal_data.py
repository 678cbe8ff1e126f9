"""PII detection and redaction in pure Spark SQL using regex matching, validation and context-based scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from modelyard.llm.batches import sanitised_text
from modelyard.llm.spans import let, redact, exclusive_scan

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5
# Context words that suggest a nearby number identifies an object rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
    "example",
    "sample",
)
CARD_WORDS = ("card", "credit", "debit", "visa", "mastercard", "amex", "payment")
PHONE_WORDS = ("phone", "telephone", "tel", "mobile", "cell", "call", "fax")
NETWORK_WORDS = ("ip", "address", "host", "client")
SOCIAL_SECURITY_WORDS = ("ssn", "social security")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check that a value has 12 to 19 digits and ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    total = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), weight_digit),
        lit(0),
        lambda a, b: a + b,
    )
    return when(
        length(_extract_digits(value)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def passes_mod97(value: Column) -> Column:
    """Check that an IBAN has a valid length and passes the ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return length(rotated).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), update_remainder) == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _has_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_valid_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Matches of ``pattern`` that pass the ``confirm`` validator get ``score`` as their initial score. Spans from a
    ``base`` recognizer are reported regardless of score. As a prefilter, a text is searched only if it contains
    the literal ``sign``, or a digit when ``sign`` is not set.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting_words: Sequence[str]
    base: bool = False
    sign: str | None = None


# Possessive quantifiers and lookbehinds do not change the matches; they keep Java's regex search linear and
# prevent stack overflows.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.8,
        ("email", "mail", "contact", "write"),
        base=True,
        sign="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        0.6,
        NETWORK_WORDS,
        base=True,
    ),
    Recognizer(
        "card", r"[0-9](?:[ -]?[0-9]){11,}+", passes_luhn, 0.7, CARD_WORDS, base=True
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_phone_length,
        0.6,
        PHONE_WORDS,
        base=True,
        sign="+",
    ),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        passes_mod97,
        0.8,
        ("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_valid_ssn,
        0.4,
        SOCIAL_SECURITY_WORDS,
    ),
    # Match the two common card formats, even when an adjacent number makes the full digit run fail validation.
    Recognizer(
        "card_number",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
        passes_luhn,
        0.6,
        CARD_WORDS,
    ),
    Recognizer(
        "phone_number",
        r"(?:\+[0-9]{1,3}[ .-]?|(?<![0-9]))(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        _has_phone_length,
        0.5,
        PHONE_WORDS,
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each row, with fields ``kind``, ``start``, ``end`` and ``score``.

    Matches of the same kind are leftmost and non-overlapping. A match that fails validation is not retried in a
    shorter form. Spans are sorted by start offset, then by recognizer order. Null or empty text has no spans.
    """
    return docs.select("doc_id", _detect_spans(recognizers, min_score).alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, preserving all rows and columns. Null text stays null."""
    return docs.withColumn(
        "text", redact(make_valid_utf8("text"), _detect_spans(recognizers, min_score))
    )


def _detect_spans(recognizers: Sequence[Recognizer], min_score: float) -> Column:
    def match_all(text: Column, has_digit: Column) -> Column:
        span_arrays = (
            when(
                text.contains(rule.sign) if rule.sign else has_digit,
                _match_recognizer(text, rule, order, min_score),
            )
            for order, rule in enumerate(recognizers)
        )
        return sort_array(concat(*(spans.otherwise(array()) for spans in span_arrays)))

    def drop_redundant_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous = get(spans, index - 1)
            return span["base"] | (index == 0) | (previous["end"] < span["end"])

        return transform(
            F.filter(spans, should_keep), lambda span: span.dropFields("order", "base")
        )

    all_spans = let(
        sanitised_text(),
        lambda text: let(
            text.rlike("[0-9]"), lambda has_digit: match_all(text, has_digit)
        ),
    )
    return let(all_spans, drop_redundant_spans)


def _match_recognizer(
    text: Column, recognizer: Recognizer, order: int, min_score: float
) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark does not expose match offsets, so they are derived from a prefix sum of the match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(gap_start: Column, index: Column) -> Column:
            start = gap_start + length(gaps[index])
            fields = {
                "start": start,
                "order": lit(order),
                "end": start + length(matches[index]),
                "kind": lit(recognizer.kind),
                "base": lit(recognizer.base),
                "score": when(
                    recognizer.confirm(matches[index]),
                    _score_match(recognizer, gaps[index], gaps[index + 1]),
                ),
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        strides = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return transform(exclusive_scan(strides, lambda a, b: a + b), build_span)

    candidates = let(
        regexp_extract_all(text, lit(recognizer.pattern), 0),
        lambda matches: let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        ),
    )
    return F.filter(
        candidates,
        lambda span: span["score"] >= (0.0 if recognizer.base else min_score),
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ",
        right(before, lit(CONTEXT_CHARACTERS)),
        left(after, lit(CONTEXT_CHARACTERS)),
    )

    def has_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")

    score = recognizer.score + CONTEXT_WEIGHT * (
        has_any(recognizer.supporting_words) - has_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.round(greatest(lit(0.0), least(score, lit(1.0))), 2)
