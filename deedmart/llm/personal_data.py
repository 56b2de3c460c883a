"""PII detection and redaction by weak supervision, using only built-in Spark functions.

Permissive regexes extract candidate spans, and three labeling functions vote on each, based on its format, gazetteers
and the preceding context. Spark counts the corpus's spans by votes and features, giving an aggregate of bounded size.
From those counts, ``label_model`` estimates the reliability of each labeling function and fits the final classifier,
which is then compiled back into a column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    flatten,
    forall,
    get,
    inline_outer,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from deedmart.llm.expressions import bind_once, prefix_sums, text_or_empty
from deedmart.llm.label_model import SpanClassifier, VotePatternCount, fit_classifier

CONTEXT_CHARS = 32
LABELING_FUNCTIONS = ("form", "gazetteer", "context")
SPAN_FEATURES = ("assigned", "long")

# Gazetteers: common given names, and capitalised words that are not part of a person's name.
GIVEN_NAMES = (
    "Ana|Andreas|Anna|Antonio|Carlos|Carmen|Claire|Daniel|David|Elizabeth|Emma|Hans|James|Jane|Jean|Jennifer|John|"
    "José|Juan|Julia|Laura|Linda|Maria|Marie|Mary|Michael|Mohammed|Paul|Peter|Pierre|Robert|Sarah|Sophie|Thomas|"
    "Ursula|Wei|William"
)
COMMON_WORDS = "Apache|Commons|Das|Der|Die|General|Les|License|Los|New|Public|Reserved|Rights|Street|The|This|United"
STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Road|Rd|Street|St|Way"
# Context keywords indicating that the following number or code is not PII.
NON_PII_CUES = "build|checksum|commit|hash|invoice|isbn|order|release|section|serial|sha|sku|version"


@dataclass(frozen=True)
class EntityType:
    """A PII entity type and the rules for its labeling functions.

    Attributes:
        proposal: Regex that extracts candidate spans as leftmost, non-overlapping matches.
        hint: Prefilter a text must pass before that regex is run: ``digit``, ``at_sign`` or ``anything``.
        well_formed: Format labeling function, which returns true, false, or null to abstain.
        listed: Regex for a positive gazetteer vote. Spans matching ``unlisted`` get a negative vote instead.
        cues: Keywords that give a positive context vote when they appear shortly before a span.
        certain: Whether a well-formed span is reported regardless of the classifier's score.
    """

    name: str
    proposal: str
    hint: str
    well_formed: Callable[[Column], Column]
    listed: str
    unlisted: str
    cues: str
    certain: bool = False


def _extract_digits(span: Column) -> Column:
    return regexp_replace(span, "[^0-9]", "")


def _is_card(span: Column) -> Column:
    """Return whether a span has 13 to 19 digits that pass the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    terms = transform(
        regexp_extract_all(reverse(span), lit("[0-9]"), 0), compute_luhn_term
    )
    passes_luhn = aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0
    return when(length(_extract_digits(span)).between(13, 19), passes_luhn).otherwise(
        False
    )


def _is_ip(span: Column) -> Column:
    return forall(
        split(span, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"),
    )


def _make_format_labeler(yes: str, no: str) -> Callable[[Column], Column]:
    return lambda span: when(span.rlike(no), False).when(span.rlike(yes), True)


# Lookbehinds and possessive quantifiers keep matching linear and avoid stack overflows on very long runs.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "at_sign",
        lambda span: lit(True),
        listed=r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)$",
        unlisted=r"(?i)\.(?:gif|jpg|png)$",
        cues="contact|e-?mail|mailto|write",
        certain=True,
    ),
    EntityType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        "digit",
        _is_ip,
        listed=r"^(?:10|172\.16|192\.168)\.",
        unlisted=r"^(?:0|127|255)\.",
        cues="address|client|host|ip",
        certain=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        "digit",
        _is_card,
        listed=r"^(?:4[0-9]{3}|5[1-5][0-9]{2}|6011)(?:[\x20-][0-9]{4}){3}$",
        unlisted="^97[89]",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        certain=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "digit",
        lambda span: length(_extract_digits(span)).between(9, 15),
        listed=r"^\+(?:1|33|34|44|49)\b",
        unlisted=r"^\+0",
        cues="call|fax|mobile|phone|tel",
        certain=True,
    ),
    EntityType(
        "local_phone",
        r"[(0-9](?<![\w+.-].|[0-9]\x20.)(?:[0-9]{3}\)\x20?|[0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\b",
        "digit",
        _make_format_labeler(yes=r"^\([2-9]", no=r"^\(?[01]"),
        listed=r"^\(?(?:202|212|213|305|312|415|571|617|703)",
        unlisted=r"^\(?8(?:00|66|77|88)",
        cues="call|fax|mobile|phone|tel",
    ),
    EntityType(
        "national_id",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "digit",
        _make_format_labeler(yes=".", no="^(?:000|666|9)|-00-|0000$"),
        listed="^[0-7]",
        unlisted="^(?:000|999)",
        cues="security|ssn|taxpayer",
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[\w-]{16})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]++",
        "digit",
        _make_format_labeler(
            yes="^[A-Z]{4}[A-Z0-9]{16}$|^[a-z]{2,4}[_-][A-Za-z0-9]{20,}$",
            no="^(?:[A-Za-z]++[_-]){3}",
        ),
        listed="^(?:AIza|AKIA|ASIA|gh[opsu]_|sk[_-]|xox[abp]-)",
        unlisted="(?i)placeholder|xxxx",
        cues="api_?key|bearer|key|passwd|password|secret|token",
    ),
    EntityType(
        "address",
        rf"[0-9](?<!\w.)[0-9]{{0,4}}(?:\x20[A-Z][a-z]++){{1,3}}\x20(?:{STREET_TYPES})\b",
        "digit",
        _make_format_labeler(yes="^[1-9]", no="^0"),
        listed=r"\b(?:Avenue|Boulevard|Road|Street)$",
        unlisted=r"\b(?:Hard Drive|Supreme Court)$",
        cues="address|lives|resides|ship",
    ),
    EntityType(
        "name",
        r"[A-Z](?<!\p{L}.)\p{Ll}++(?<!\bDr|\bMr|\bMrs|\bMs|\bDear|\bHerr|\bFrau)(?:\x20\p{Lu}\p{Ll}++){1,2}+",
        "anything",
        lambda span: when(span.rlike(r"^(\S+)\x20\1\b"), False),
        listed=rf"\b(?:{GIVEN_NAMES})\x20",
        unlisted=rf"\b(?:{COMMON_WORDS})\b",
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|señora?|signed",
    ),
)
HIGH_CONFIDENCE_TYPES = tuple(entity.name for entity in ENTITY_TYPES if entity.certain)


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a PII classifier from the votes on every candidate span in ``docs``, without ground-truth labels."""
    return _fit_from_candidates(docs, _extract_candidate_spans())


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``certain`` flag of each detected PII span.

    Positions are 0-based code point offsets and the end is exclusive. Spans are ordered by entity type, then by
    start; spans of different types may overlap. If no ``classifier`` is given, one is fitted on ``docs``.

    Each row is scanned independently and in full, so duplicate rows are preserved and other columns may be null. A
    null or empty text has no spans. An existing ``spans`` column is replaced.
    """
    return docs.withColumn("spans", _detect_spans(docs, classifier))


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each span that :func:`find_personal_data` detects in ``text`` with a type placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. A null text stays null, and all rows and other columns are kept.
    """
    text = col("text")
    spans = _detect_spans(docs, classifier)
    masked = bind_once(
        spans,
        lambda detected: when(
            size(detected) > 0, _mask_spans(text, detected)
        ).otherwise(text),
    )
    return docs.withColumn("text", masked)


def _fit_from_candidates(docs: DataFrame, candidates: Column) -> SpanClassifier:
    counts = (
        docs.select(inline_outer(candidates))
        .groupBy("kind", "votes", "traits")
        .count()
        .collect()
    )
    pattern_counts = sorted(
        VotePatternCount(*row) for row in counts if row.kind is not None
    )
    return fit_classifier(
        pattern_counts, len(ENTITY_TYPES), len(LABELING_FUNCTIONS), len(SPAN_FEATURES)
    )


def _detect_spans(docs: DataFrame, classifier: SpanClassifier | None) -> Column:
    candidates = _extract_candidate_spans()
    classifier = classifier or _fit_from_candidates(docs, candidates)

    def is_high_confidence(span: Column) -> Column:
        return lit([entity.certain for entity in ENTITY_TYPES])[span["kind"]] & (
            span["votes"][LABELING_FUNCTIONS.index("form")] > 0
        )

    def log_odds(span: Column) -> Column:
        features = concat(span["votes"], span["traits"])
        bias = lit(classifier.biases)[span["kind"]]
        return sum(
            (features[i] * weight for i, weight in enumerate(classifier.weights)), bias
        )

    def to_detection(span: Column) -> Column:
        entity_name = lit([entity.name for entity in ENTITY_TYPES])[span["kind"]].alias(
            "kind"
        )
        return struct(
            entity_name,
            span["start"].alias("start"),
            span["end"].alias("end"),
            is_high_confidence(span).alias("certain"),
        )

    return transform(
        F.filter(
            candidates, lambda span: is_high_confidence(span) | (log_odds(span) > 0)
        ),
        to_detection,
    )


def _extract_candidate_spans() -> Column:
    """Extract candidate spans from ``text`` with their entity type index (``kind``), offsets, ``votes`` and ``traits``.

    Offsets are computed from the cumulative lengths of a regex's matches and the gaps between them.
    """
    text = text_or_empty()

    def find_matches(entity: EntityType, prefilters: Column) -> Column:
        matches = regexp_extract_all(text, lit(entity.proposal), 0).alias("matches")
        result = struct(matches, split(text, entity.proposal).alias("gaps"))
        return when(prefilters[entity.hint] & text.rlike(entity.proposal), result)

    def build_spans(result: Column, entity_index: Column) -> Column:
        matches, gaps = result["matches"], result["gaps"]

        def label_match(end: Column, i: Column) -> Column:
            return bind_once(
                right(gaps[i], lit(CONTEXT_CHARS)),
                lambda context: _apply_labeling_functions(
                    entity_index, matches[i], context, end
                ),
            )

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(prefix_sums(offset_deltas), label_match)

    conditions = {
        "digit": text.rlike("[0-9]"),
        "at_sign": text.contains("@"),
        "anything": lit(True),
    }
    prefilters = struct(
        *[condition.alias(name) for name, condition in conditions.items()]
    )
    matches_by_type = bind_once(
        prefilters,
        lambda flags: array(*[find_matches(entity, flags) for entity in ENTITY_TYPES]),
    )
    spans_by_type = transform(
        matches_by_type,
        lambda result, entity_index: when(
            result.isNotNull(), build_spans(result, entity_index)
        ),
    )
    return flatten(array_compact(spans_by_type))


def _apply_labeling_functions(
    entity_index: Column, span: Column, context: Column, end: Column
) -> Column:
    """Return a span's offsets, votes and features, given its entity type index and the preceding text."""

    def dispatch_by_type(labeler: Callable[[EntityType], Column]) -> Column:
        return coalesce(
            *[
                when(entity_index == i, labeler(entity))
                for i, entity in enumerate(ENTITY_TYPES)
            ]
        )

    def is_preceded_by(cues: str) -> Column:
        return context.rlike(rf"(?i)(?<!\p{{L}})(?:{cues})(?:\W++\w++){{0,2}}\W*+$")

    votes = array(
        dispatch_by_type(lambda entity: entity.well_formed(span)),
        dispatch_by_type(
            lambda entity: when(span.rlike(entity.unlisted), False).when(
                span.rlike(entity.listed), True
            )
        ),
        when(dispatch_by_type(lambda entity: is_preceded_by(entity.cues)), True).when(
            is_preceded_by(NON_PII_CUES), False
        ),
    )
    features = array(context.rlike(r"""[:=][\s"']*+$"""), length(span) >= 20)
    return struct(
        entity_index.alias("kind"),
        (end - length(span)).alias("start"),
        end.alias("end"),
        transform(votes, lambda vote: coalesce(vote.cast("int") * 2 - 1, lit(0))).alias(
            "votes"
        ),
        features.cast("array<int>").alias("traits"),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders using a sweep line over their boundaries, keeping the text outside all spans.

    The text is sliced as UTF-32, whose fixed width allows random access without scanning from the start.
    """

    def to_events(span: Column) -> Column:
        def make_event(boundary: str, delta: int) -> Column:
            return struct(
                span[boundary].alias("at"),
                lit(delta).alias("step"),
                span["kind"].alias("kind"),
            )

        return array(make_event("start", 1), make_event("end", -1))

    def encode_utf32(string: Column) -> Column:
        return encode(string, "UTF-32")

    def sweep(encoded: Column, events: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(
                encoded, 4 * start + 1, coalesce(4 * (end - start), length(encoded))
            )

        def render_segment(depth: Column, i: Column) -> Column:
            # The leading space stops the decoder from treating a zero-width no-break space as a byte-order mark.
            segment = concat(
                encode_utf32(lit(" ")),
                slice_text(events[i]["at"], get(events, i + 1)["at"]),
            )
            placeholder = concat(lit("["), upper(events[i]["kind"]), lit("]"))
            starts_redaction = (depth == 1) & (events[i]["step"] == 1)
            return when(depth == 0, substr(decode(segment, "UTF-32"), lit(2))).when(
                starts_redaction, placeholder
            )

        return concat_ws(
            "",
            left(text, events[0]["at"]),
            transform(prefix_sums(events["step"]), render_segment),
        )

    sorted_events = sort_array(flatten(transform(spans, to_events)))
    return bind_once(
        encode_utf32(text),
        lambda encoded: bind_once(sorted_events, lambda events: sweep(encoded, events)),
    )
