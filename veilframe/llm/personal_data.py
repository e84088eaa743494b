"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) with regexes and a trained tagger.

The regexes match the standard formats. They also label a sample of the corpus, which is used to train the tagger in
:mod:`veilframe.llm.span_tagger`. Training examples are augmented with real-world variants, such as
``name [at] example [dot] org`` or a phone number without its country code, so the tagger finds spans the regexes miss.
"""

import random
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veilframe.functions.literals import quoted
from veilframe.llm.corpus import in_sample, map_texts, select_texts, sanitize_text
from veilframe.llm.span_tagger import Example, Span, SpanTagger
from veilframe.runtime import checkpoint

SPANS_TYPE = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)
_TAGGING_BYTES = 2**21
_EXAMPLE_CHARACTERS = 72
_BATCH_EXAMPLES = 48
_EDGE_MARGIN = 24


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = [number.lstrip("0") for number in re.findall("[0-9]+", value)]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _digits(value)[::-1]
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(digits))
    return (
        13 <= len(digits) <= 19
        and sum(number // 10 + number % 10 for number in weighted) % 10 == 0
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


def _augment_email(value: str, draw: random.Random) -> str:
    """Obfuscate an email address, randomizing its words half the time to avoid overfitting to the corpus's domains."""
    name, _, domain = value.partition("@")
    if draw.random() < 0.5:
        word_lengths = draw.choices(range(2, 9), k=draw.randint(1, 2)), draw.choices(
            range(2, 9), k=draw.randint(2, 3)
        )
        name, domain = (
            ".".join(
                "".join(draw.choices(string.ascii_lowercase, k=n)) for n in lengths
            )
            for lengths in word_lengths
        )
    template = draw.choice([" [{}] ", "[{}]", " ({}) ", "({})"])
    return (
        name
        + template.format("at")
        + domain.replace(".", draw.choice([".", template.format("dot")]))
    )


def _augment_ip(value: str, draw: random.Random) -> str:
    return draw.choice(["[.]", "(.)"]).join(value.rsplit(".", draw.choice([1, 3])))


def _augment_card(value: str, draw: random.Random) -> str:
    return draw.choice(" -.").join(re.findall(".{1,4}", _digits(value)))


def _augment_phone(value: str, draw: random.Random) -> str:
    digits = _digits(value)
    template = draw.choice(
        ["({}) {}-{}", "({}) {} {}", "{}-{}-{}", "{}.{}.{}", "1-{}-{}-{}"]
    )
    return template.format(digits[-10:-7], digits[-7:-4], digits[-4:])


@dataclass(frozen=True)
class _PiiKind:
    """Rules for one PII kind. ``pattern`` matches the standard format, and ``loose`` any format the tagger may report.

    If the pattern fails at the start of a ``run``, it fails throughout, so the search skips the whole run. This keeps
    matching linear on very long words and numbers.
    """

    pattern: str
    run: str
    loose: str
    is_valid: Callable[[str], bool]
    respell: Callable[[str, random.Random], str]


# Standard formats.
_EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
_IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
_CARD = r"[0-9]([\x20-]?[0-9])+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Permissive formats that constrain the tagger's predictions.
_AT = r"(@| ?[\[(]at[\])] ?)"
_DOT = r"(\.| ?[\[(](dot|\.)[\])] ?)"
_LOOSE_EMAIL = rf"[a-z0-9._%+-]{{1,64}}{_AT}[a-z0-9-]+({_DOT}[a-z0-9-]+)+"
_LOOSE_IP = rf"[0-9]+({_DOT}[0-9]+){{3}}"
_LOOSE_CARD = r"[0-9]([ .-]?[0-9]){12,18}"
_LOOSE_PHONE = r"\(?[0-9][ ().0-9-]{4,16}[ .-][0-9]{4}"

KINDS = {
    "email": _PiiKind(_EMAIL, "[A-Za-z0-9._%+-]+", _LOOSE_EMAIL, bool, _augment_email),
    "ip": _PiiKind(_IP, "[0-9]+", _LOOSE_IP, _is_ip_address, _augment_ip),
    "card": _PiiKind(_CARD, "[0-9]", _LOOSE_CARD, _is_card, _augment_card),
    "phone": _PiiKind(_PHONE, r"\+", _LOOSE_PHONE, _is_phone, _augment_phone),
}

# Negative examples: dates, times, amounts, versions and counters. The tagger treats all digits as equivalent.
_NON_PII_FORMATS = (
    "0000-00-00",
    "0000-00-00 00:00",
    "00.00.0000",
    "0,000,000.00",
    "0.00.0",
    "000000",
    "0000000000",
    "(0000)",
)


def _find_pattern_spans(texts: pa.Array) -> list[list[Span]]:
    """For each text, return each kind's leftmost non-overlapping matches that pass validation."""
    spans_by_row = [[] for _ in range(len(texts))]
    for name, kind in KINDS.items():
        regex = re.compile(f"(?P<hit>{kind.pattern})|{kind.run}")
        for row in np.flatnonzero(pc.match_substring_regex(texts, kind.pattern)):
            matches = (
                match for match in regex.finditer(texts[row].as_py()) if match["hit"]
            )
            spans_by_row[row] += [
                Span(name, *match.span())
                for match in matches
                if kind.is_valid(match["hit"])
            ]
    return spans_by_row


def _align_to_valid_values(text: str, prediction: Span) -> Iterator[Span]:
    """Yield the spans of standalone values that overlap a predicted span and pass validation for its kind.

    The model's boundaries can be off by a few characters, and it cannot learn a checksum.
    """
    kind = KINDS[prediction.kind]
    regex = re.compile(rf"(?i)(?<!\w)(?<![0-9][ .-]){kind.loose}(?!\w|[ .-][0-9])")
    for start in range(max(prediction.start - _EDGE_MARGIN, 0), prediction.end):
        if (
            (match := regex.match(text, start))
            and match.end() > prediction.start
            and kind.is_valid(match[0])
        ):
            yield Span(prediction.kind, *match.span())


def _find_spans(tagger: SpanTagger | None, texts: pa.Array) -> pa.Array:
    pattern_spans = _find_pattern_spans(texts)
    spans_by_row = [[(*span, True) for span in spans] for spans in pattern_spans]
    for row, spans in (tagger.tag(texts) if tagger else {}).items():
        text = texts[row].as_py()
        is_covered = np.zeros(len(text), bool)
        for _, start, end in pattern_spans[row]:
            is_covered[start:end] = True
        for span in (
            aligned
            for prediction in spans
            for aligned in _align_to_valid_values(text, prediction)
        ):
            if not is_covered[span.start : span.end].any():
                is_covered[span.start : span.end] = True
                spans_by_row[row].append((*span, False))
        spans_by_row[row].sort(key=lambda span: (list(KINDS).index(span[0]), span[1]))
    return pa.array(spans_by_row, pa.list_(_ARROW_SPAN))


def detect_pii_spans(text: Column | str, tagger: SpanTagger | None = None) -> Column:
    """Return PII spans as ``SPANS_TYPE``, sorted by kind and start. Without a tagger, only regexes are used."""
    return map_texts(
        sanitize_text(text), partial(_find_spans, tagger), SPANS_TYPE, _TAGGING_BYTES
    )


def label_by_patterns(
    docs: DataFrame, *, sample_rows: int = 20_000, text_col: str = "text"
) -> DataFrame:
    """Return ``text`` and regex-labelled ``spans`` for about ``sample_rows`` rows of an unlabelled corpus."""
    texts = docs.select(F.col(quoted(text_col)).alias("text"))
    sample = texts.filter(in_sample(sample_rows / max(docs.count(), 1), "text"))
    return sample.select(
        sanitize_text("text").alias("text"), detect_pii_spans("text").alias("spans")
    )


def _sample_snippets(labelled: DataFrame, limit: int) -> list[list[Example]]:
    """Sample up to ``limit`` distinct snippets around spans and ``limit`` background ones, with their overlapping spans.

    Background snippets come from a random position in a text and its first digit, where false positives are most likely.
    """
    radius = _EXAMPLE_CHARACTERS
    centres = (
        "concat(transform(spans, s -> struct(true AS at_span, CAST(s.start AS LONG) AS centre)), "
        "transform(array(pmod(xxhash64(text), length(text)), regexp_instr(text, '[0-9]')), "
        "c -> struct(false AS at_span, c AS centre)))"
    )
    valid_spans = F.filter(
        "spans", lambda span: (span.start < span.end) & span.kind.isin(*KINDS)
    )
    snippets = checkpoint(
        labelled.filter("text != ''")
        .select("text", F.coalesce(valid_spans, F.array()).alias("spans"))
        .selectExpr("*", f"inline({centres})")
        .selectExpr("*", f"greatest(centre - {radius}, 0) AS origin")
        .selectExpr(
            "at_span",
            f"substring(text, origin + 1, {2 * radius}) AS text",
            f"transform(filter(spans, s -> s.end > origin AND s.start < origin + {2 * radius}), "
            "s -> struct(s.kind, s.start - origin AS start, s.end - origin AS end)) AS spans",
        )
        .distinct()
    )
    pools = (
        snippets.filter(condition).orderBy(F.xxhash64("text", "spans")).take(limit)
        for condition in ("at_span", "!at_span")
    )
    return [
        [(row.text, [Span(*span) for span in row.spans]) for row in pool]
        for pool in pools
        if pool
    ]


def _augment_example(example: Example, draw: random.Random) -> Example:
    """Randomly reformat spans or replace them with non-PII numbers, then crop the snippet to the training length."""
    text, spans = example
    augmented, new_spans, cursor = "", [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if max(start, 0) < cursor:
            continue
        value = text[max(start, 0) : end]
        rand = draw.random() if 0 <= start and end <= len(text) else 1
        augmented = augmented + text[cursor : max(start, 0)]
        cursor = end
        if rand < 0.15:
            augmented += draw.choice(_NON_PII_FORMATS)
            continue
        value = KINDS[kind].respell(value, draw) if rand < 0.7 else value
        new_spans.append(
            Span(kind, len(augmented) + min(start, 0), len(augmented) + len(value))
        )
        augmented += value
    text = augmented + text[cursor:]
    # Bias the crop towards the second half of the snippet, where the span is located.
    max_offset = max(len(text) - _EXAMPLE_CHARACTERS, 0)
    offset = round(draw.triangular(0, max_offset, 0.75 * max_offset))
    return text[offset : offset + _EXAMPLE_CHARACTERS], [
        Span(kind, start - offset, end - offset) for kind, start, end in new_spans
    ]


def _sample_batch(
    pools: Sequence[Sequence[Example]], draw: random.Random
) -> list[Example]:
    """Sample a batch of augmented examples from the first and last pools in a 3:1 ratio."""
    return [
        _augment_example(draw.choice(pools[0 if i % 4 else -1]), draw)
        for i in range(_BATCH_EXAMPLES)
    ]


def train_tagger(
    labelled: DataFrame, *, max_snippets: int = 4000, steps: int = 300, seed: int = 0
) -> SpanTagger:
    """Train a tagger on ``text`` and ``spans``, an array of ``kind`` with ``start`` and ``end`` character offsets.

    Spark extracts short snippets from all rows. Up to ``max_snippets`` around spans, and as many background snippets,
    are collected to the driver for training in NumPy. Null spans and empty texts are skipped. If there is no text to
    train on, the tagger detects nothing.
    """
    tagger = SpanTagger(list(KINDS), seed)
    draw = random.Random(seed)
    if pools := _sample_snippets(labelled, max_snippets):
        tagger.fit([_sample_batch(pools, draw) for _ in range(steps)])
    return tagger


def find_personal_data(
    docs: DataFrame,
    tagger: SpanTagger,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``: ``kind``, ``start`` and ``end`` in characters, and ``by_pattern``.

    Every valid regex match is reported, even when different kinds overlap. The tagger scans every text in full. Its
    predictions are aligned to complete values, and added if they overlap no regex match and pass validation.

    Null or empty text has no spans, and long text is processed in overlapping windows. Rows with null or duplicate ids
    are processed normally, extra columns are ignored, and empty input produces no rows.
    """
    return select_texts(docs, id_col, text_col).select(
        "doc_id", detect_pii_spans("text", tagger).alias("spans")
    )
