"""Information-theoretic PII sanitisation. Runs entirely in the JVM.

The protected entities are identifiers detected by pattern matching. Masking them is not enough if a co-occurring
name or number allows re-identification. The disclosure risk of a term t for an entity e is their pointwise mutual
information, normalised by the entity's information content,

    log(p(e | t) / p(e)) / -log p(e),

which is 0 for an unrelated term and 1 for one that never occurs without the entity. All probabilities are document
frequencies over the deduplicated corpus. A term at or above the threshold is sanitised wherever it occurs, even in
documents that do not contain the entity (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization").
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    length,
    lit,
    ln,
    lower,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from tillhouse.functions import exprs
from tillhouse.llm.frames import (
    broadcast_if_small,
    columns_except,
    pack_columns,
    valid_utf8_text,
)
from tillhouse.llm.identifiers import (
    KINDS,
    split_into_blocks,
    substring_from_blocks,
    find_identifiers,
    let,
    matches,
    prefix_scan,
)
from tillhouse.operators.balance import skew_join
from tillhouse.sources.scratch import materialize

RESULT_COLUMNS = ("spans", "sanitised_text")
TERM_KIND = "term"

_TERM_CHARACTERS = r"\p{L}\p{N}\p{M}"
_CODE_POINTS_PER_TERM = 40
_GENERAL_LETTERS = 2


def sanitise(
    docs: DataFrame,
    *,
    threshold: float = 0.95,
    context_terms: int = 10,
    min_contexts: int = 2,
) -> DataFrame:
    """Return one row per document, replacing `text` with its PII `spans` and the `sanitised_text`.

    Each span has a `kind` (email, ip, card, phone or term) and `start` and `end` offsets in code points, end
    exclusive. Spans are sorted by start, then by kind in the order listed. Identifiers of different kinds may overlap,
    and all are reported. In the text, identifiers are masked with their kind, such as [EMAIL], and terms get the
    replacement from `disclosing_terms`.

    Null and empty texts produce no spans and an empty sanitised text. Texts are never truncated, and duplicate
    rows get the same result. Other columns pass through unless their names collide with the added columns.
    Empty input returns an empty result.
    """
    rows = docs.select(
        pack_columns(columns_except(docs, ["text", *RESULT_COLUMNS])),
        valid_utf8_text().alias("text"),
    )
    rows = rows.withColumn("key", xxhash64("text"))
    terms = disclosing_terms(
        docs,
        threshold=threshold,
        context_terms=context_terms,
        min_contexts=min_contexts,
    )
    terms = broadcast_if_small(
        materialize(terms.select("term", "replacement")), "48 + octet_length(term)"
    )
    occurrences = rows.select("key", _explode_distinct_terms()).join(terms, "term")
    terms_by_text = materialize(
        occurrences.groupBy("key").agg(
            expr("collect_set(struct(term, replacement)) AS risky")
        )
    )
    terms_by_text = broadcast_if_small(
        terms_by_text,
        "aggregate(risky, 32L, (total, use) -> total + 48 + octet_length(use.term))",
    )
    annotated = rows.join(terms_by_text, "key", "left").withColumn(
        "found", explode(array(_all_spans()))
    )

    def to_output_span(span: Column) -> Column:
        bounds = (span[name].cast("bigint").alias(name) for name in ("start", "end"))
        return struct(_span_kind(span).alias("kind"), *bounds)

    result = annotated.withColumns(
        {
            "spans": transform("found", to_output_span),
            "sanitised_text": _replace_spans(),
        }
    )
    return result.select("row.*", *RESULT_COLUMNS)


def disclosing_terms(
    docs: DataFrame,
    *,
    threshold: float = 0.95,
    context_terms: int = 10,
    min_contexts: int = 2,
) -> DataFrame:
    """Return lowercase terms whose maximum `disclosure` of any identifier is at least `threshold`, with a `replacement`.

    A term co-occurs with an identifier in every text that contains both, at any distance. Texts are deduplicated, so
    copies do not affect the result. An identifier's context is the `context_terms` terms on either side of it.
    Co-occurrence is treated as chance unless the term appears outside the identifier in texts covering at least
    `min_contexts` distinct contexts. A term is generalised to a short prefix if terms with that prefix are common
    enough to stay below the threshold, and is removed otherwise.
    """
    if not 0 < threshold <= 1 or context_terms < 1:
        raise ValueError(
            "the threshold must lie above 0 and up to 1, and a context needs a term"
        )
    texts, n_texts = _distinct_texts(docs)
    doc_freqs = materialize(
        texts.select(_explode_distinct_terms())
        .groupBy("term")
        .agg(count("*").alias("term_texts"))
    )
    context_hash = "xxhash64(sort_array(collect_set(xxhash64(context)))) AS wording"
    mentions = texts.select("key", inline(_extract_mentions(context_terms))).groupBy(
        "key", "entity"
    )
    mentions = materialize(
        mentions.agg(
            *exprs(context_hash, "flatten(collect_list(own_terms)) AS own_terms")
        )
    )

    entities = mentions.groupBy("entity").agg(
        *exprs("count(*) AS texts", "count(DISTINCT wording) AS wordings")
    )
    # A term in more than `most_texts` texts stays below the threshold even if it occurs in every text with the entity.
    entities = entities.filter(col("wordings") >= min_contexts).selectExpr(
        "entity",
        f"ln({n_texts} / texts) AS information",
        f"ceil(texts * pow({n_texts} / texts, 1 - {threshold!r}D)) AS most_texts",
    )
    mentions = materialize(skew_join(mentions, entities, "entity"), replacing=mentions)
    pairs = _count_cooccurrences(
        texts, mentions, doc_freqs.filter(col("term_texts") >= min_contexts)
    )
    pairs = pairs.filter(col("wordings") >= min_contexts)
    disclosure = expr("1 + try_divide(ln(meetings / term_texts), information)")
    risky_terms = pairs.withColumn("disclosure", disclosure).filter(
        col("disclosure") >= threshold
    )
    risky_terms = risky_terms.groupBy("term").agg(
        *exprs("max(disclosure) AS disclosure", "min(information) AS information")
    )

    # Disclosure is bounded by a term's information content, and a prefix is at least as frequent as any of its terms.
    prefix = substring("term", 1, _GENERAL_LETTERS).alias("prefix")
    prefixes = doc_freqs.groupBy(prefix).agg(
        ln(n_texts / F.max("term_texts")).alias("prefix_information")
    )
    is_safe = f"prefix != term AND prefix_information < {threshold!r}D * information"
    return skew_join(risky_terms.select("*", prefix), prefixes, "prefix").selectExpr(
        "term", "disclosure", f"if({is_safe}, prefix || '*', '') AS replacement"
    )


def _distinct_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct texts, with their hash as `key`, and their count. Only duplicated texts are materialized."""
    rows = docs.select(valid_utf8_text().alias("text")).select(
        xxhash64("text").alias("key"), "text"
    )
    key_counts = materialize(rows.groupBy("key").count())
    duplicate_keys = broadcast_if_small(
        key_counts.filter("count > 1").select("key"), "16"
    )
    deduplicated = materialize(
        skew_join(rows, duplicate_keys, "key", "semi").distinct()
    )
    return (
        skew_join(rows, duplicate_keys, "key", "anti").union(deduplicated),
        key_counts.count(),
    )


def _count_cooccurrences(
    texts: DataFrame, mentions: DataFrame, terms: DataFrame
) -> DataFrame:
    """Count co-occurrences (`meetings`) and distinct contexts (`wordings`) per entity and term rare enough to disclose it."""
    freq_limits = materialize(
        mentions.groupBy("key").agg(expr("max(most_texts) AS most_texts"))
    )
    (max_doc_freq,) = freq_limits.selectExpr("coalesce(max(most_texts), 0)").first()
    terms = broadcast_if_small(
        terms.filter(col("term_texts") <= max_doc_freq), "48 + octet_length(term)"
    )
    occurrences = texts.join(broadcast_if_small(freq_limits, "24"), "key")
    occurrences = occurrences.select(
        "key", "most_texts", explode(_extract_terms(col("text"))).alias("term")
    )
    occurrences = skew_join(occurrences, terms, "term").filter(
        "term_texts <= most_texts"
    )
    occurrences = occurrences.groupBy("key", "term", "term_texts").agg(
        expr("count(*) AS uses")
    )
    occurs_outside_entity = (
        "uses > size(filter(own_terms, own -> own = term)) AS outside"
    )
    return (
        skew_join(occurrences, mentions, "key")
        .filter("term_texts <= most_texts")
        .selectExpr("*", occurs_outside_entity)
        .groupBy("entity", "information", "term", "term_texts")
        .agg(
            *exprs(
                "count(*) AS meetings",
                "count(DISTINCT if(outside, wording, NULL)) AS wordings",
            )
        )
    )


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(f"[{_TERM_CHARACTERS}]+"), 0)


def _explode_distinct_terms() -> Column:
    return explode(array_distinct(_extract_terms(col("text")))).alias("term")


def _span_kind(span: Column) -> Column:
    return lit([*KINDS, TERM_KIND])[span["rank"]]


def _extract_mentions(context_terms: int) -> Column:
    """Return each identifier in `text` as a hash of its normalised value (`entity`), its `context` and `own_terms`."""
    context_chars = context_terms * _CODE_POINTS_PER_TERM

    def build_mention(blocks: Column, span: Column) -> Column:
        before = reverse(
            _extract_terms(
                substring_from_blocks(
                    blocks, span["start"] - context_chars, span["start"]
                )
            )
        )
        after = _extract_terms(
            substring_from_blocks(blocks, span["end"], span["end"] + context_chars)
        )
        digits = regexp_replace(span["value"], "[^0-9]", "")
        normalised = when(_span_kind(span).isin("card", "phone"), digits).otherwise(
            lower(span["value"])
        )
        entity = xxhash64(span["rank"], normalised)
        context = concat(
            F.slice(before, 1, context_terms), F.slice(after, 1, context_terms)
        )
        return struct(
            entity.alias("entity"),
            context.alias("context"),
            _extract_terms(span["value"]).alias("own_terms"),
        )

    def spans_to_mentions(spans: Column) -> Column:
        mentions = let(
            split_into_blocks(col("text")),
            lambda blocks: transform(spans, lambda span: build_mention(blocks, span)),
        )
        return when(size(spans) > 0, mentions)

    return let(find_identifiers(col("text")), spans_to_mentions)


def _preceding_max_ends(spans: Column) -> Column:
    """Return the maximum end offset of all preceding spans, for each span and for the end of the text."""
    return prefix_scan(concat(array(lit(0)), spans["end"]), greatest)


def _all_spans() -> Column:
    """Return the identifier spans in `text`, plus the spans of `risky` terms that do not start inside one."""
    lookaround_suffix = f"[{_TERM_CHARACTERS}])"
    pattern = concat(
        lit(f"(?iu)(?<!{lookaround_suffix}(?:"),
        array_join("risky.term", "|"),
        lit(f")(?!{lookaround_suffix}"),
    )

    def drop_nested_terms(spans: Column) -> Column:
        return let(
            _preceding_max_ends(spans),
            lambda max_ends: F.filter(
                spans,
                lambda span, i: (span["rank"] < len(KINDS))
                | (span["start"] >= max_ends[i]),
            ),
        )

    text = col("text")
    return let(
        sort_array(concat(find_identifiers(text), matches(text, pattern, len(KINDS)))),
        drop_nested_terms,
    )


def _replace_spans() -> Column:
    """Return `text` with the spans in `found` replaced. Spans fully covered by earlier ones are skipped."""
    text, spans = col("text"), col("found")

    def splice(precomputed: Column) -> Column:
        blocks = precomputed["blocks"]
        max_ends = precomputed["reach"]

        def render_segment(span: Column, i: Column) -> Column:
            label = concat(lit("["), upper(_span_kind(span)), lit("]"))
            generalised = try_element_at(
                precomputed["replacements"], lower(span["value"])
            )
            replacement = when(span["rank"] < len(KINDS), label).otherwise(generalised)
            before = substring_from_blocks(blocks, max_ends[i], span["start"])
            return concat_ws("", before, when(span["end"] > max_ends[i], replacement))

        tail = substring_from_blocks(blocks, element_at(max_ends, -1), length(text))
        return concat_ws("", transform(spans, render_segment), tail)

    precomputed = struct(
        split_into_blocks(text).alias("blocks"),
        _preceding_max_ends(spans).alias("reach"),
        map_from_entries("risky").alias("replacements"),
    )
    return when(size(spans) > 0, let(precomputed, splice)).otherwise(text)
