"""Information-theoretic sanitisation of personal data, in built-in functions only.

Patterns find the protected entities. Masking those is not enough, since the words around an entity can give it away.
As in Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization", a term t discloses
an entity c by the share PMI(c; t) / IC(c) of its information, estimated from their co-occurrence in the corpus.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from airtally.llm.columns import to_valid_utf8, unpack_row, pack_row, with_struct_fields
from airtally.llm.shuffles import workspace
from airtally.llm.spans import bind, sort_spans, gaps, find_matches, replace_spans
from airtally.operators.lookup import is_broadcastable, lookup, salted_join
from airtally.storage.scratch import materialize

_WORD = r"[\p{L}\p{M}\p{N}]+"
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value: string, replacement: string>>"
_OUTPUT_COLUMNS = ("pii", "sanitized")


@dataclass(frozen=True)
class Detector:
    """A kind of entity: the matches of `pattern` that `accepts` takes. Texts that lack `clue` are not searched."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: lit(True)
    clue: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    digits = split(reverse(_extract_digits(value)), "").cast("array<int>")
    weighted = transform(
        digits, lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9)
    )
    passes_luhn = aggregate(weighted, lit(0), lambda total, d: total + d) % 10 == 0
    return length(_extract_digits(value)).between(16, 19) & passes_luhn


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# Possessive quantifiers and the guards at the start change no match. They keep long runs of letters or digits from
# taking quadratic time or overflowing the stack.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
DETECTORS = (
    Detector("email", _EMAIL, clue="@"),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_ip_address,
        clue=r"[0-9]\.[0-9]",
    ),
    Detector("card", r"[0-9](?:[ -]?[0-9])++", _is_card, clue="[0-9]"),
    Detector("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, clue=r"\+"),
)


def stem(term: Column) -> Column:
    """Generalize a term to its first two characters, as one does with a postcode or a surname."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class Policy:
    """What is protected, and how much of it a term may disclose.

    A term co-occurs with an entity if it is among the `context_words` words on either side, up to the next entity.
    It is revealing if it discloses `max_disclosure` or more. It then becomes its `generalize`d form, or is removed if
    that form discloses as much. Every pair is judged, even one that occurs once. So that little evidence counts for
    less, each term is given `smoothing` further occurrences that stand near the entity only by chance.
    """

    detectors: Sequence[Detector] = DETECTORS
    context_words: int = 10
    smoothing: float = 1.0
    max_disclosure: float = 0.9
    generalize: Callable[[Column], Column] = stem


def sanitize(
    docs: DataFrame,
    policy: Policy = Policy(),
    everywhere: bool = True,
    text_column: str = "text",
) -> DataFrame:
    """Add `pii`, the spans of entities and revealing terms, and `sanitized`, the text with their replacements.

    Spans are ordered by detector, with the kind `term` last, and then by start. Spans of different kinds may overlap,
    and are then replaced together. A revealing term gives its entity away wherever it stands, so it is replaced in
    all documents. Turning `everywhere` off leaves those without an entity as they are.

    Columns of those two names are replaced. Texts of any length are searched whole; a null text has no spans and
    stays null. Repeated rows get equal results, and each of them is counted. An empty table gives an empty result.
    """
    texts = docs.select(pack_row(docs), to_valid_utf8(text_column).alias("text"))
    marked = with_struct_fields(
        texts, struct(find_entities(col("text"), policy.detectors).alias("pii"))
    )
    stored = materialize(
        marked.select("row", "pii", monotonically_increasing_id().alias("row_no"))
    )
    original = col("row")[text_column]
    rows = stored.withColumn("text", original).withColumn("text", to_valid_utf8("text"))
    exposed = rows.filter(size("pii") > 0)
    terms = materialize(
        _find_term_spans(
            rows if everywhere else exposed, find_revealing_terms(rows, exposed, policy)
        )
    )
    rewritten = when(size("pii") > 0, replace_spans(col("text"), col("pii"))).otherwise(
        original
    )
    cleaned = (
        _join_by_row(rows, terms, "left")
        .withColumn("pii", concat("pii", coalesce("terms", array())))
        .withColumn("sanitized", rewritten)
    )
    return unpack_row(cleaned, _OUTPUT_COLUMNS)


def find_entities(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """The spans that the detectors accept, by detector and then by start."""

    def spans_of(detector: Detector) -> Column:
        accepted = F.filter(
            find_matches(text, detector.pattern),
            lambda match: detector.accepts(match["value"]),
        )
        kind = lit(detector.kind)
        mask = lit(f"[{detector.kind.upper()}]")
        spans = transform(
            accepted,
            lambda match: struct(
                match["start"], match["end"], kind, match["value"], mask
            ),
        )
        return when(text.rlike(detector.clue), spans.cast(_SPANS_TYPE)).otherwise(
            array()
        )

    return concat(*map(spans_of, detectors))


def find_revealing_terms(
    corpus: DataFrame, exposed: DataFrame, policy: Policy
) -> DataFrame:
    """Each revealing `term` with its highest `disclosure` and its `replacement`.

    Terms are counted in every `text` of `corpus`. `exposed` holds those texts that have entities, with these in `pii`.
    """
    words = corpus.select(explode(_extract_words(col("text"))).alias("word"))
    with workspace(corpus.sparkSession, "pii") as keep:
        vocabulary = keep(
            words.groupBy(lower("word").alias("term")).agg(
                count("*").alias("occurrences")
            )
        )
        total = vocabulary.agg(F.sum("occurrences")).first()[0] or 1
        pairs = keep(_count_cooccurrences(exposed, policy))
        reach = pairs.groupBy("entity").agg(F.sum("together").alias("reach"))
        measured = salted_join(
            keep(salted_join(pairs, reach, ["entity"], "term")),
            vocabulary,
            ["term"],
            "entity",
        )
        general = policy.generalize(col("term")).alias("general")
        disclosure = _disclosure_score(total, policy.smoothing)
        disclosures = measured.select(
            "entity", "term", "reach", general, disclosure.alias("disclosure")
        )
        revealing = keep(disclosures.filter(col("disclosure") >= policy.max_disclosure))

        # A general form occurs wherever any of its terms does.
        near = pairs.groupBy("entity", general).agg(F.sum("together").alias("together"))
        anywhere = vocabulary.groupBy(general).agg(
            F.sum("occurrences").alias("occurrences")
        )
        widened = keep(salted_join(revealing, near, ["entity", "general"], "term"))
        safe = bool_and(disclosure < policy.max_disclosure)
        replacement = when(safe, col("general")).otherwise("[REMOVED]")
        verdicts = salted_join(widened, anywhere, ["general"], "term").groupBy(
            "term", "general"
        )
        return materialize(
            verdicts.agg(
                F.max("disclosure").alias("disclosure"),
                replacement.alias("replacement"),
            ).drop("general")
        )


def _disclosure_score(total_words: int, smoothing: float) -> Column:
    """PMI over information content, where an entity's probability is that of a word standing near it."""
    prior = col("reach") / total_words
    posterior = (least("together", "occurrences") + smoothing * prior) / (
        col("occurrences") + smoothing
    )
    return when(prior < 1, log(posterior / prior) / -log(prior)).otherwise(0.0)


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _extract_non_entity_words() -> Column:
    """The words of `text` around the spans `pii`. An entity also ends a word that runs into it."""
    around = bind(
        sort_spans(col("pii")),
        lambda spans: array_join(gaps(col("text"), spans)["text"], " "),
    )
    return _extract_words(when(size("pii") > 0, around).otherwise(col("text")))


def _count_cooccurrences(exposed: DataFrame, policy: Policy) -> DataFrame:
    """Per `entity` and `term`, how often they stand `together`."""

    def contexts(spans: Column) -> Column:
        def context(between: Column, span: Column, i: Column) -> Column:
            sides = (reverse(between[i]), between[i + 1])
            nearest = concat(
                *(F.slice(side, 1, policy.context_words) for side in sides)
            )
            return struct(
                xxhash64(span["kind"], lower(span["value"])).alias("entity"),
                nearest.alias("words"),
            )

        gap_words = transform(
            gaps(col("text"), spans), lambda gap: _extract_words(gap["text"])
        )
        return bind(
            gap_words,
            lambda between: transform(spans, lambda span, i: context(between, span, i)),
        )

    return (
        exposed.select(bind(sort_spans(col("pii")), contexts).alias("contexts"))
        .select(inline("contexts"))
        .select("entity", explode("words").alias("word"))
        .groupBy("entity", lower("word").alias("term"))
        .agg(count("*").alias("together"))
    )


def _join_by_row(rows: DataFrame, stored: DataFrame, how: str) -> DataFrame:
    """Join on the unique `row_no`, which needs no salts. The texts are not shuffled if `stored` is small."""
    return rows.join(
        broadcast(stored) if is_broadcastable(stored) else stored, "row_no", how
    )


def _find_term_spans(rows: DataFrame, revealing: DataFrame) -> DataFrame:
    """Per row, the spans of revealing terms outside its entities."""
    # Locating words costs far more than listing them, so it is done only in the texts that hold a revealing one.
    listed = rows.select("row_no", explode(_extract_non_entity_words()).alias("word"))
    hits = lookup(
        listed.withColumn("term", lower("word")), revealing, ["term"], "row_no"
    )
    holders = materialize(
        hits.filter(col("replacement").isNotNull()).select("row_no").distinct()
    )
    words = (
        _join_by_row(rows, holders, "left_semi")
        .select(
            "row_no",
            inline(
                bind(sort_spans(col("pii")), lambda spans: gaps(col("text"), spans))
            ),
        )
        .select("row_no", col("start").alias("offset"), "text")
        .select("row_no", "offset", inline(find_matches(col("text"), _WORD)))
        .withColumn("term", lower("value"))
    )
    found = lookup(words, revealing, ["term"], "row_no").filter(
        col("replacement").isNotNull()
    )
    offset = col("offset")
    span = struct(
        offset + col("start"), offset + col("end"), lit("term"), "value", "replacement"
    )
    return found.groupBy("row_no").agg(
        sort_array(collect_list(span)).cast(_SPANS_TYPE).alias("terms")
    )
