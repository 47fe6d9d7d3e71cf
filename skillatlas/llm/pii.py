"""Detect and mask personally identifiable information (PII) using built-in Spark functions.

A regex finds candidate spans, a check such as Luhn or mod-97 validates them, and nearby context
words raise or lower the score. All logic is expressed as row-level expressions, so there is no
shuffle. The patterns are possessive and anchored, which keeps matching linear in the text length.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from skillatlas.llm.columns import bind_once, prefix_scan, text_or_empty

MIN_SCORE = 0.5
CONTEXT_LENGTH = 40
SUPPORT, DOUBT = 0.3, 0.2

# Context words suggesting that a number identifies an item rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "version",
    "isbn",
    "sku",
    "part",
)

# Context words that indicate a phone number.
_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "teléfono",
    "téléphone",
)

# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    ``clue`` is a cheap prefilter regex that every match contains, and ``confirm`` validates a match.
    ``score`` is the base score of a valid match, before adjusting for ``supporting`` and negative
    context words.
    """

    kind: str
    pattern: str
    clue: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: Sequence[str]


def passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        value = digit.cast("int") * (1 + position % 2)
        return when(value > 9, value - 9).otherwise(value)

    values = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_valid_card(match: Column) -> Column:
    return bind_once(
        _extract_digits(match),
        lambda digits: when(
            F.length(digits).between(14, 19), passes_luhn(digits)
        ).otherwise(False),
    )


def _is_valid_ip(match: Column) -> Column:
    return forall(
        split(match, r"\."), lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4].|1?.?.?)$")
    )


_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda match: lit(True),
        0.9,
        ("email", "mail", "contact", "correo", "courriel"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "[0-9]",
        _is_valid_ip,
        0.7,
        ("ip", "address", "host", "client", "login"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]",
        _is_valid_card,
        0.8,
        ("card", "credit", "visa", "mastercard", "karte", "tarjeta", "carte"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{_IBAN_PATTERN})\b",
        "[0-9]",
        passes_mod_97,
        0.9,
        ("iban", "account", "bank", "konto", "cuenta", "compte"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        "[0-9]",
        lambda match: ~match.rlike("^(000|666|9)|-00-|-0000$"),
        0.3,
        ("ssn", "social security"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9(+.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        "[0-9]",
        lambda match: match.rlike(r"^\(?[2-9]"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)

_SPANS_SCHEMA = (
    "array<struct<start: int, turn: int, end: int, kind: string, score: double>>"
)


def find_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of (kind, start, end, score), sorted by start and then by recognizer order.

    Offsets are in code points and the end is exclusive. Each recognizer finds its leftmost
    non-overlapping matches; a match that fails validation is dropped without retrying a shorter one.
    Spans of different kinds may overlap. At the default ``min_score``, context never suppresses an
    email, IP address, card, international phone number or IBAN; the other kinds require a supporting
    context word. A null or empty text has no spans. A very long text is scanned in full by a single
    task, which holds a few copies of it and all its matches in memory.
    """
    empty_spans = array().cast(_SPANS_SCHEMA)

    def run_recognizers(full_text: Column) -> Column:
        spans_by_prefilter: dict[str, list[Column]] = {}
        for recognizer_index, recognizer in enumerate(recognizers):
            spans_by_prefilter.setdefault(recognizer.clue, []).append(
                _find_recognizer_spans(full_text, recognizer, recognizer_index)
            )
        span_arrays = [
            when(full_text.rlike(prefilter), concat(*spans)).otherwise(empty_spans)
            for prefilter, spans in spans_by_prefilter.items()
        ]
        return concat(empty_spans, *span_arrays)

    accepted_spans = F.filter(
        bind_once(text_or_empty(text), run_recognizers),
        lambda span: span["score"] >= min_score,
    )
    return transform(
        sort_array(accepted_spans),
        lambda span: struct(
            *[span[name].alias(name) for name in ("kind", "start", "end", "score")]
        ),
    )


def mask_spans(text: Column | str, spans: Column) -> Column:
    """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans share one."""
    text = col(text) if isinstance(text, str) else text

    def replace_spans(
        bound_spans: Column, max_ends: Column, utf32_text: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Prepend a BOM so the decoder does not mistake a leading U+FEFF in the text for one.
            slice_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return decode(
                concat(lit("\ufeff".encode("utf-32-be")), slice_bytes), "UTF-32"
            )

        def render_gap_and_placeholder(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            placeholder = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(
            element_at(max_ends, -1), (F.length(utf32_text) / 4).cast("int")
        )
        return concat(
            array_join(transform(bound_spans, render_gap_and_placeholder), ""), suffix
        )

    def apply_mask(bound_spans: Column) -> Column:
        # UTF-32 is fixed-width, so the cost of a slice depends on its length and not its offset.
        utf32_text = encode(make_valid_utf8(text), "UTF-32")
        max_ends = prefix_scan(bound_spans["end"], greatest)
        masked_text = bind_once(
            max_ends,
            lambda ends: bind_once(
                utf32_text, lambda utf32: replace_spans(bound_spans, ends, utf32)
            ),
        )
        return when(size(bound_spans) > 0, masked_text).otherwise(text)

    return bind_once(spans, apply_mask)


def mask_pii(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Return every input row, with the spans detected by ``find_pii_spans`` masked in its text.

    Texts without PII, including null and empty ones, are unchanged, as are all other columns.
    """
    spans = find_pii_spans(text_column, recognizers, min_score)
    return documents.withColumn(text_column, mask_spans(text_column, spans))


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, recognizer_index: int
) -> Column:
    """Return a span for each of the recognizer's matches, with a null score if validation fails.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def score_matches(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            context = concat_ws(
                " ",
                right(gaps[i], lit(CONTEXT_LENGTH)),
                left(gaps[i + 1], lit(CONTEXT_LENGTH)),
            )
            score = bind_once(
                context,
                lambda context_text: recognizer.score
                + SUPPORT * _contains_any_word(context_text, recognizer.supporting)
                - DOUBT * _contains_any_word(context_text, NEGATIVE_CONTEXT_WORDS),
            )
            capped_score = F.round(least(score, lit(1.0)), 6)
            return struct(
                (ends[i] - F.length(match)).alias("start"),
                lit(recognizer_index).alias("turn"),
                ends[i].alias("end"),
                lit(recognizer.kind).alias("kind"),
                when(recognizer.confirm(match), capped_score).alias("score"),
            )

        return transform(matches, build_span)

    def locate_matches(matches: Column) -> Column:
        def build_spans_from_gaps(gaps: Column) -> Column:
            offset_deltas = transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )
            return bind_once(
                prefix_scan(offset_deltas, add),
                lambda ends: score_matches(matches, gaps, ends),
            )

        spans = bind_once(split(text, recognizer.pattern), build_spans_from_gaps)
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_SCHEMA))

    return bind_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches
    )


def _contains_any_word(context: Column, words: Sequence[str]) -> Column:
    """Return 1 if the context contains any of the words (case-insensitive), otherwise 0."""
    if not words:
        return lit(0)
    words_pattern = "|".join(rf"\Q{word}\E" for word in words)
    return context.rlike(rf"(?iU)\b(?:{words_pattern})\b").cast("int")
