"""Detection and redaction of PII and the terms that disclose it (Sánchez and Batet, "C-sanitized", 2016).

Regexes detect the protected *entities*: email addresses, IP addresses, card numbers and phone numbers. Masking an
entity is not enough if a nearby word, such as a surname, occurs almost nowhere else. With probabilities estimated
from document frequencies in the corpus, a term t *discloses* the fraction PMI(e; t) / IC(e) of an entity e, where
IC(e) = -log p(e) and PMI(e; t) = log p(e | t) - log p(e). This module uses only built-in column expressions.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelbridge.llm.columns import (
    bind,
    content_hash,
    prefix_sums,
    unique_column_name,
    text_or_empty,
)
from reelbridge.llm.steps import Steps, settle
from reelbridge.operators.joins import lookup_join, bloom_prefilter, union_by_name

TERM_KIND = "term"
REDACTION_MARKER = "[REDACTED]"

_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,replacement:string>>"
_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]"

# Indexing by code point scans a string from the start, so long texts are split into blocks first.
_BLOCK_CHARS = 1024

# Shorter terms would match the prefix or suffix of an address by chance.
_MIN_AFFIX_CHARS = 3


class Detector(NamedTuple):
    """Detection rule for one entity type: a cheap text prefilter, a regex, and a validator for each match."""

    kind: str
    may_occur: Callable[[Column], Column]
    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(match: Column) -> Column:
    """Validate the length and the Luhn checksum, which doubles every second digit from the right."""

    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    checksum = F.aggregate(
        F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.when(
        F.length(_extract_digits(match)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


# Possessive quantifiers and lookbehinds don't affect matches; they avoid deep stacks and quadratic time on long runs.
DETECTORS = (
    Detector(
        "email",
        lambda text: text.contains("@"),
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
    ),
    Detector(
        "ip",
        lambda text: text.rlike(r"[0-9]\.[0-9]"),
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4_address,
    ),
    Detector(
        "card",
        lambda text: text.rlike("[0-9]"),
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
    ),
    Detector(
        "phone",
        lambda text: text.contains("+"),
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)


def truncated(term: Column) -> Column:
    """Generalize a term to its first three characters (the first half if short), as is common for postal codes."""
    return F.concat(
        F.left(term, F.least(F.shiftright(F.length(term), 1), F.lit(3))), F.lit("*")
    )


def sanitize(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_support: int = 2,
    generalize: Callable[[Column], Column] = truncated,
    context_size: int = 3,
) -> DataFrame:
    """Add `pii_spans` and the `sanitized` text, in which each span is substituted with its replacement.

    A span has `start`, `end` (code points, end exclusive), `kind` and `replacement`. Entities are masked with
    placeholders such as `[EMAIL]`; overlapping entities use the placeholder of the first. In a document with an
    entity, a term (a case-insensitive run of letters and digits) that discloses at least `max_disclosure` of it
    becomes a span of kind `term`. It is replaced by its generalization, or by `[REDACTED]` if that also reaches
    the threshold.

    Rare words produce spurious co-occurrences, so a term and an entity must co-occur in `min_support` distinct
    texts to count as related, unless one text links them directly: the term is within `context_size` terms or
    entities on either side of the entity, or it is a word of the entity, or a prefix or suffix of one, as "Doe" is
    of `jdoe7@example.org`.

    Documents without an entity are never modified. A null text has no spans and stays null. Duplicate rows are
    preserved and count toward document frequencies, but add no support. `doc_id` is not read. Other columns are
    preserved unless they share a name with an added column. Empty input produces empty output.
    """
    key_col = unique_column_name(docs, "key")
    term_spans_col = unique_column_name(docs, "terms")
    docs = docs.drop("pii_spans", "sanitized")
    pii_columns = {
        "pii_spans": find_entity_spans(text_or_empty()),
        key_col: content_hash(F.col("text")),
    }
    # Only documents with entities, a small fraction of most corpora, are materialized and shuffled.
    pii_docs = settle(docs.where(_has_entity(text_or_empty())).withColumns(pii_columns))
    with Steps() as steps:
        by_text = pii_docs.groupBy(F.col(key_col).alias("key"), "text", "pii_spans")
        texts = steps.settle(by_text.agg(F.count("*").alias("copies")))
        term_spans = settle(
            _find_disclosing_spans(
                docs,
                texts,
                max_disclosure,
                min_support,
                generalize,
                context_size,
                steps,
            )
        )

    empty_spans = F.array().cast(_SPANS_TYPE)
    joined = pii_docs.join(term_spans.toDF(key_col, term_spans_col), key_col, "left")
    annotated = joined.withColumn(
        "pii_spans",
        F.sort_array(F.concat("pii_spans", F.coalesce(term_spans_col, empty_spans))),
    )
    redacted_docs = annotated.drop(key_col, term_spans_col).withColumn(
        "sanitized", _replace_spans(F.col("text"), F.col("pii_spans"), _mask)
    )
    clean_docs = docs.where(~_has_entity(text_or_empty())).withColumns(
        {"pii_spans": empty_spans, "sanitized": F.col("text")}
    )
    return clean_docs.unionByName(redacted_docs)


def find_entity_spans(text: Column) -> Column:
    """Find each detector's valid leftmost non-overlapping matches. Spans of different kinds may overlap."""
    empty_spans = F.array().cast(_SPANS_TYPE)
    spans = [
        F.when(detector.may_occur(text), _detect_spans(text, detector)).otherwise(
            empty_spans
        )
        for detector in DETECTORS
    ]
    return F.sort_array(F.concat(*spans))


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _has_entity(text: Column) -> Column:
    has_match = F.lit(False)
    for detector in DETECTORS:
        has_match |= F.when(
            detector.may_occur(text),
            F.exists(_extract_matches(text, detector.pattern), detector.accepts),
        ).otherwise(False)
    return has_match


def _detect_spans(text: Column, detector: Detector) -> Column:
    """Return a detector's spans, with offsets from the cumulative lengths of the matches and the gaps between them."""

    def to_span(match: Column, end: Column) -> Column:
        fields = (
            end - F.length(match),
            end,
            F.lit(detector.kind),
            F.lit(f"[{detector.kind.upper()}]"),
        )
        return F.when(match.isNotNull() & detector.accepts(match), F.struct(*fields))

    def locate_matches(matches: Column) -> Column:
        lengths = F.zip_with(
            F.split(text, detector.pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        return F.array_compact(F.zip_with(matches, prefix_sums(lengths), to_span))

    return bind(_extract_matches(text, detector.pattern), locate_matches).cast(
        _SPANS_TYPE
    )


def _find_disclosing_spans(
    docs: DataFrame,
    texts: DataFrame,
    max_disclosure: float,
    min_support: int,
    generalize: Callable[[Column], Column],
    context_size: int,
    steps: Steps,
) -> DataFrame:
    """Return the spans of terms that reach `max_disclosure`, per `key` of the distinct texts with entities."""
    entities = steps.settle(_extract_entities(texts, context_size))
    direct_links = entities.select(
        "entity",
        "entity_texts",
        F.explode(_with_generalizations(F.col("clues"), generalize)).alias("term"),
    )
    cooccurrences = steps.settle(
        _entity_term_pairs(
            texts,
            entities.drop("clues").distinct(),
            direct_links,
            min_support,
            generalize,
        )
    )
    pairs = union_by_name(
        cooccurrences,
        direct_links.select("entity", "term", F.lit(True).alias("direct")),
    )
    pair_counts = pairs.groupBy("entity", "term").agg(
        F.max("entity_docs").alias("entity_docs"),
        F.sum("copies").alias("joint_docs"),
        F.count("copies").alias("support"),
        F.when(F.bool_or("direct"), 1).otherwise(min_support).alias("needed"),
    )
    supported_pairs = steps.settle(
        pair_counts.where("support >= needed").drop("support", "needed")
    )
    pair_stats = lookup_join(
        supported_pairs,
        _document_frequencies(docs, supported_pairs, generalize),
        "term",
        "left",
    )
    information_content = F.log(docs.count() / F.col("entity_docs"))
    # Document frequencies undercount a term that adjoins an entity with no separator.
    pmi = (
        F.log(F.col("joint_docs") / F.greatest("term_docs", "joint_docs"))
        + information_content
    )
    is_disclosing = (pmi > 0) & (pmi >= max_disclosure * information_content)
    disclosing_pairs = steps.settle(
        pair_stats.where(is_disclosing).select("entity", "term")
    )
    # Disclosing terms are rare. Join on distinct rows, since Spark would push a semi join below the Bloom filter.
    disclosures = bloom_prefilter(cooccurrences, disclosing_pairs, "term").join(
        disclosing_pairs, ["entity", "term"]
    )
    unsafe_terms = steps.settle(disclosures.select("key", "term").distinct())

    mentions = _locate_terms(
        bloom_prefilter(texts, unsafe_terms, "key").join(
            unsafe_terms.select("key").distinct(), "key"
        )
    )
    unsafe_mentions = bloom_prefilter(mentions, unsafe_terms, "term").join(
        unsafe_terms, ["key", "term"]
    )
    redactions = unsafe_terms.select(
        "key", F.col("term").alias("general"), F.lit(REDACTION_MARKER).alias("removal")
    )
    span = F.struct("start", "end", F.lit(TERM_KIND), F.coalesce("removal", "general"))
    replacements = unsafe_mentions.withColumn(
        "general", generalize(F.col("term"))
    ).join(redactions, ["key", "general"], "left")
    return replacements.groupBy("key").agg(
        F.collect_list(span).cast(_SPANS_TYPE).alias("spans")
    )


def _extract_entities(texts: DataFrame, context_size: int) -> DataFrame:
    """Return each text's entities, with their directly linked terms in `clues`.

    Entities that occur in exactly the same texts have identical statistics, so they share one `entity` id. A
    duplicated address list is then paired with its terms once rather than once per address.
    """
    values = bind(
        _split_blocks(F.col("text")),
        lambda blocks: F.transform(
            "pii_spans",
            lambda span: F.lower(
                _substring_from_blocks(blocks, span["start"], span["end"])
            ),
        ),
    )
    text_entities = texts.select(
        "key", "copies", F.explode(F.array_distinct(values)).alias("value")
    )
    entity_stats = text_entities.groupBy("value").agg(
        F.bit_xor(F.xxhash64("key")).alias("entity"),
        F.sum("copies").alias("entity_docs"),
        F.count("*").alias("entity_texts"),
    )
    contexts = F.arrays_zip(
        values.alias("value"),
        _context_terms(_terms_by_gap(), values, context_size).alias("clues"),
    )
    mentions = texts.select("key", "copies", F.inline(contexts)).toDF(
        "key", "copies", "value", "clues"
    )
    return lookup_join(mentions, entity_stats, "value").drop("value")


def _terms_by_gap() -> Column:
    """Return one array of terms for the gap before each entity, plus one for the text after the last entity."""

    def extract_gaps(blocks: Column, ends: Column) -> Column:
        leading_gaps = F.transform(
            "pii_spans",
            lambda span, index: _substring_from_blocks(
                blocks, ends[index], span["start"]
            ),
        )
        return F.concat(leading_gaps, F.array(F.substr("text", F.array_max(ends) + 1)))

    sorted_ends = F.array_prepend(F.sort_array(F.col("pii_spans")["end"]), 0)
    gaps = bind(
        _split_blocks(F.col("text")),
        lambda blocks: bind(sorted_ends, lambda ends: extract_gaps(blocks, ends)),
    )
    return F.transform(
        gaps,
        lambda gap: F.transform(
            _extract_matches(gap, f"{_TERM_CHAR_PATTERN}++"), lambda term: F.lower(term)
        ),
    )


def _context_terms(terms_by_gap: Column, values: Column, context_size: int) -> Column:
    """Return, for each entity in a text, the terms in its context window and the fragments of its value."""

    def extract_neighbors(gaps: Column) -> Column:
        # An empty placeholder term represents each entity, so a term neighbors only a few entities of a long list.
        flat_terms = F.flatten(
            F.transform(gaps, lambda gap: F.concat(gap, F.array(F.lit(""))))
        )
        positions = prefix_sums(
            F.transform(F.slice(gaps, 1, F.size(gaps) - 1), lambda gap: F.size(gap) + 1)
        )

        def extract_window(terms: Column, position: Column) -> Column:
            start = F.greatest(position - context_size, F.lit(1))
            window = F.transform(
                F.sequence(start, position + context_size),
                lambda index: F.get(terms, index - 1),
            )
            return F.filter(window, lambda term: term != "")

        return bind(
            flat_terms,
            lambda terms: F.transform(
                positions, lambda position: extract_window(terms, position)
            ),
        )

    def extract_fragments(gaps: Column) -> Column:
        term_lengths = F.array_distinct(
            F.transform(F.flatten(gaps), lambda term: F.length(term))
        )
        return bind(
            term_lengths,
            lambda lengths: F.transform(
                values, lambda value: _entity_fragments(value, lengths)
            ),
        )

    return bind(
        terms_by_gap,
        lambda gaps: F.zip_with(
            extract_neighbors(gaps),
            extract_fragments(gaps),
            lambda a, b: F.array_union(a, b),
        ),
    )


def _entity_fragments(value: Column, lengths: Column) -> Column:
    """Return an entity's words, with and without digits, and their prefixes and suffixes of the given lengths."""

    def with_affixes(word: Column) -> Column:
        valid_lengths = F.filter(
            lengths, lambda length: length.between(_MIN_AFFIX_CHARS, F.length(word) - 1)
        )
        affixes = F.transform(
            valid_lengths,
            lambda length: F.array(F.left(word, length), F.substr(word, -length)),
        )
        return F.concat(F.array(word), F.flatten(affixes))

    words = F.array_union(
        _extract_matches(value, f"{_TERM_CHAR_PATTERN}++"),
        _extract_matches(value, r"\p{L}++"),
    )
    return F.flatten(F.transform(words, with_affixes))


def _entity_term_pairs(
    texts: DataFrame,
    entities: DataFrame,
    direct_links: DataFrame,
    min_support: int,
    generalize: Callable[[Column], Column],
) -> DataFrame:
    """Pair each text's entities with its terms and their generalizations.

    An entity in fewer than `min_support` texts can only be related to directly linked terms, so others are skipped.
    """
    is_rare = F.col("entity_texts") < min_support
    linked_terms = (
        direct_links.where(is_rare)
        .groupBy("entity")
        .agg(F.collect_set("term").alias("wanted"))
    )
    candidates = union_by_name(
        entities.where(~is_rare), entities.where(is_rare).join(linked_terms, "entity")
    )
    terms = texts.select(
        "key", F.array_distinct(F.flatten(_terms_by_gap())).alias("terms")
    )
    # Generalizations can be derived from the terms, so they are added after the shuffle.
    joined = terms.join(candidates, "key").withColumn(
        "forms", _with_generalizations(F.col("terms"), generalize)
    )
    paired_terms = F.when(is_rare, F.array_intersect("forms", "wanted")).otherwise(
        F.col("forms")
    )
    return joined.select(
        "key", "copies", "entity", "entity_docs", F.explode(paired_terms).alias("term")
    )


def _with_generalizations(
    terms: Column, generalize: Callable[[Column], Column]
) -> Column:
    return bind(
        terms,
        lambda bound: F.array_union(
            bound, F.transform(bound, lambda term: generalize(term))
        ),
    )


def _locate_terms(texts: DataFrame) -> DataFrame:
    """Return the start and end offsets of every `term` outside the entity spans."""

    def mask_with_spaces(span: Column, covered: Column, end: Column) -> Column:
        return F.repeat(F.lit(" "), end - F.greatest(span["start"], covered))

    def with_start_offsets(tokens: Column) -> Column:
        ends = prefix_sums(F.transform(tokens, lambda token: F.length(token)))
        return F.zip_with(
            tokens, ends, lambda token, end: F.struct(token, end - F.length(token))
        )

    # A token is a term with its trailing separators, or the separators before the first term.
    masked_text = _replace_spans(F.col("text"), F.col("pii_spans"), mask_with_spaces)
    token_array = _extract_matches(
        masked_text,
        f"{_TERM_CHAR_PATTERN}++{_TERM_SEPARATOR_PATTERN}*+|{_TERM_SEPARATOR_PATTERN}++",
    )
    tokens = texts.select("key", F.inline(bind(token_array, with_start_offsets))).toDF(
        "key", "token", "start"
    )
    words = tokens.withColumn(
        "word", F.regexp_extract("token", f"^{_TERM_CHAR_PATTERN}*+", 0)
    ).where("word != ''")
    return words.selectExpr(
        "key", "start", "start + length(word) AS `end`", "lower(word) AS term"
    )


def _document_frequencies(
    docs: DataFrame, target_terms: DataFrame, generalize: Callable[[Column], Column]
) -> DataFrame:
    """Count the corpus documents containing each target term or generalization, plus Bloom filter false positives."""
    terms = F.transform(
        F.array_distinct(_extract_matches(text_or_empty(), f"{_TERM_CHAR_PATTERN}++")),
        lambda term: F.lower(term),
    )
    doc_terms = docs.select(
        F.explode(_with_generalizations(terms, generalize)).alias("term")
    )
    return (
        bloom_prefilter(doc_terms, target_terms, "term")
        .groupBy("term")
        .agg(F.count("*").alias("term_docs"))
    )


def _split_blocks(text: Column) -> Column:
    return _extract_matches(text, f"(?s).{{1,{_BLOCK_CHARS}}}+")


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """Return the code points in [`start`, `end`), or an empty string if `end` precedes `start`."""
    length = F.greatest(end - start, F.lit(0))
    covering_blocks = F.slice(
        blocks,
        (start / _BLOCK_CHARS).cast("int") + 1,
        (length / _BLOCK_CHARS).cast("int") + 2,
    )
    return F.substring(
        F.array_join(covering_blocks, ""), start % _BLOCK_CHARS + 1, length
    )


def _mask(span: Column, covered: Column, end: Column) -> Column:
    return F.when(span["start"] >= covered, span["replacement"]).otherwise("")


def _replace_spans(
    text: Column, spans: Column, replace: Callable[[Column, Column, Column], Column]
) -> Column:
    """Replace one or more spans, which must be sorted by start offset.

    `replace` receives a span and the end offsets covered before and after including it. With the end offsets sorted
    independently, text is preserved exactly where a start exceeds the previous end.
    """

    def rebuild_text(blocks: Column, ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            return F.concat(
                _substring_from_blocks(blocks, ends[index], span["start"]),
                replace(span, ends[index], ends[index + 1]),
            )

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            F.substr(text, F.array_max(ends) + 1),
        )

    sorted_ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    return bind(
        _split_blocks(text),
        lambda blocks: bind(sorted_ends, lambda ends: rebuild_text(blocks, ends)),
    )
