"""Sanitising personal data, and the words that give it away (after Sánchez and Batet, 2016).

An identifier ``c`` carries the information ``IC(c) = -log p(c)``. A term ``t`` discloses the part
``PMI(c; t) = log(p(c | t) / p(c))`` of it, all of it if the term never occurs without the identifier. Both are
estimated from the documents of the corpus. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    bit_xor,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from wardcast.llm.documents import DOCUMENT_KEY, digest, select_texts
from wardcast.llm.execution import Workspace, materialize_for_application, look_up
from wardcast.llm.identifiers import (
    IDENTIFIER_TYPES,
    IdentifierType,
    extract_digits,
    find_identifiers,
    make_span,
)
from wardcast.llm.text_columns import (
    between,
    match_end_offsets,
    prefix_scan,
    bind_once,
    encode_fixed_width,
)
from wardcast.operators.sieve import BloomFilter, sparse_left_join

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SanitizationPolicy:
    """Which terms are sanitised, and how.

    A term occurs with an identifier if one document has both, however far apart. It is revealing if it discloses
    more than ``max_disclosure`` of the identifier's information. Scant evidence is smoothed: each term counts as
    seen in ``prior_documents`` more documents, which have the identifier only by chance. A revealing term is
    generalised to its first ``stem_chars`` characters and a star if that is sure to disclose no more, and removed
    otherwise.
    """

    kinds: Sequence[IdentifierType] = IDENTIFIER_TYPES
    prior_documents: float = 1.0
    max_disclosure: float = 0.9
    stem_chars: int = 2


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Find each row's identifiers and revealing terms, and replace them.

    Each row gives ``doc_id``, ``spans`` of ``(kind, start, end)`` in code points, and ``sanitized_text``. Spans
    are ordered by start and then by kind as in the policy, with the kind ``term`` last. Identifiers become their
    kind, as in ``[EMAIL]``. A revealing term is replaced in every document, whatever its case, also where its
    identifier is absent. Identifiers may overlap; a term that starts within one is not listed.

    A null text is empty and has no spans. Ids play no part; repeated rows count as documents each, and get
    equal results.
    """
    rows, text = select_texts(docs), col("text")
    with Workspace(docs.sparkSession, "disclosure") as work:
        revealing = work.materialize(_find_sensitive_terms(rows, policy, work))
        occurrences = materialize_for_application(
            _find_term_occurrences(rows, revealing, work)
        )

    def marked(span: Column) -> Column:
        return span.withField("value", concat(lit("["), upper(span["kind"]), lit("]")))

    identifiers = transform(find_identifiers(text, policy.kinds), marked)
    terms = when(col("terms").isNull(), array()).otherwise(
        _find_term_spans(text, col("terms"), len(policy.kinds))
    )
    outcome = bind_once(
        sort_array(concat(identifiers, terms)),
        lambda spans: _replace_spans(text, spans),
    )
    return sparse_left_join(rows, occurrences, DOCUMENT_KEY).select(
        "doc_id", inline(array(outcome))
    )


def find_sensitive_terms(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """The terms that ``sanitize`` replaces: ``term``, ``n_documents``, greatest ``disclosure`` and ``replacement``."""
    with Workspace(docs.sparkSession, "disclosure") as work:
        return materialize_for_application(
            _find_sensitive_terms(select_texts(docs), policy, work)
        )


def _find_sensitive_terms(
    rows: DataFrame, policy: SanitizationPolicy, work: Workspace
) -> DataFrame:
    n_rows = rows.count()
    terms = rows.select(explode(_extract_distinct_terms(col("text"))).alias("term"))
    terms = work.materialize(terms.groupBy("term").agg(count("*").alias("n_documents")))

    chance = col("n_mentioning") / (n_rows + 1)
    smoothed = (col("n_together") + policy.prior_documents * chance) / (
        col("n_documents") + policy.prior_documents
    )

    def disclosure(chance_given_term: Column) -> Column:
        return 1 - log(least(chance_given_term, lit(1.0))) / log(chance)

    # A stem is in at least as many documents as its commonest term, which bounds what it can disclose.
    stem = substring("term", 1, policy.stem_chars)
    stems = work.materialize(
        terms.groupBy(stem.alias("stem")).agg(F.max("n_documents").alias("n_with_stem"))
    )
    pairs = work.materialize(_count_co_occurrences(rows, policy, work))
    paired_terms = work.materialize(
        terms.join(pairs.select("term").distinct(), "term", "left_semi")
    )
    risky = (
        look_up(pairs, paired_terms, ["term"], "n_documents", "inner")
        .withColumns({"disclosure": disclosure(smoothed), "stem": stem})
        .filter(col("disclosure") > policy.max_disclosure)
    )
    stem_disclosure = F.max(disclosure(col("n_mentioning") / col("n_with_stem")))
    stem_is_safe = (length("term") > policy.stem_chars) & (
        stem_disclosure <= policy.max_disclosure
    )
    replacement = when(stem_is_safe, concat(stem, lit("*"))).otherwise("")
    by_term = look_up(risky, stems, ["stem"], "n_with_stem", "inner").groupBy(
        "term", "n_documents"
    )
    return by_term.agg(
        F.max("disclosure").alias("disclosure"), replacement.alias("replacement")
    )


def _count_co_occurrences(
    rows: DataFrame, policy: SanitizationPolicy, work: Workspace
) -> DataFrame:
    """Each ``term`` with the most documents, ``n_together``, that it shares with an identifier in ``n_mentioning``."""
    numbered = rows.select(monotonically_increasing_id().alias("row"), "text")
    mentioning = work.materialize(
        numbered.select("row", inline(_extract_mentions(col("text"), policy)))
    )
    mentions = mentioning.select("row", explode("entities").alias("entity"))

    # Identifiers in the very same documents have the same counts, so one stands for all. A long list of
    # addresses would otherwise pair each of them with each of its terms.
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "row")) for seed in range(2)))
    entities = mentions.groupBy("entity").agg(
        count("*").alias("n_mentioning"), fingerprint.alias("documents")
    )
    entities = (
        entities.groupBy("n_mentioning", "documents")
        .agg(F.min("entity").alias("entity"))
        .drop("documents")
    )
    mentions = look_up(
        mentions, work.materialize(entities), ["entity"], "n_mentioning", "inner"
    )

    together = mentions.join(mentioning, "row").select(
        "entity", "n_mentioning", explode("terms").alias("term")
    )
    pairs = together.groupBy("entity", "n_mentioning", "term").count()
    return pairs.groupBy("term", "n_mentioning").agg(F.max("count").alias("n_together"))


def _extract_mentions(text: Column, policy: SanitizationPolicy) -> Column:
    """One item if a text has identifiers: their different digests as ``entities``, and all its ``terms``."""

    def entity(span: Column) -> Column:
        value = when(
            span["kind"].isin("card", "phone"), extract_digits(span["value"])
        ).otherwise(lower(span["value"]))
        return digest(concat_ws(":", span["kind"], value))

    def mentions(spans: Column) -> Column:
        entities = array_distinct(transform(spans, entity)).alias("entities")
        return when(
            size(spans) > 0,
            array(struct(entities, _extract_distinct_terms(text).alias("terms"))),
        )

    return bind_once(find_identifiers(text, policy.kinds), mentions)


def _find_term_occurrences(
    rows: DataFrame, revealing: DataFrame, work: Workspace
) -> DataFrame:
    """Each document's key with ``terms``: the number and the replacement of each revealing term in it."""
    # Words far outnumber the revealing ones, so the sieve is a fine one.
    sieve = BloomFilter(revealing.select("term"), keys_per_cell=1)
    words = rows.select(
        *DOCUMENT_KEY, posexplode(_extract_terms(col("text"))).alias("number", "term")
    )
    sifted = work.materialize(sieve.passing(words.withColumn("term", lower("term"))))
    found = look_up(sifted, revealing, ["term"], "n_documents", "inner")
    return found.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("number", "replacement")).alias("terms")
    )


def _find_term_spans(text: Column, terms: Column, place: int) -> Column:
    def spans(words: Column, ends: Column) -> Column:
        def span(term: Column) -> Column:
            return make_span(
                words[term["number"]],
                ends[term["number"]],
                "term",
                place,
                value=term["replacement"],
            )

        return transform(terms, span)

    return bind_once(
        _extract_terms(text),
        lambda words: bind_once(
            match_end_offsets(text, TERM_PATTERN, words),
            lambda ends: spans(words, ends),
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """The sorted spans that are reported, and the text with each one's ``value`` in its place."""

    def outcome(reached: Column) -> Column:
        """``reached`` has, for each span and after the last, the furthest end of the spans before."""

        def listed(span: Column, at: Column) -> Column:
            shown = struct(
                *(span[name].alias(name) for name in ("kind", "start", "end"))
            )
            return when(
                (span["kind"] != "term") | (span["start"] >= reached[at]), shown
            )

        def rewritten(wide_text: Column) -> Column:
            def piece(span: Column, at: Column) -> Column:
                gap = between(wide_text, reached[at], span["start"])
                return when(span["start"] >= reached[at], concat(gap, span["value"]))

            rest = between(wide_text, element_at(reached, -1), length(text))
            return concat(array_join(transform(spans, piece), ""), rest)

        sanitized = when(
            size(spans) > 0, bind_once(encode_fixed_width(text), rewritten)
        ).otherwise(text)
        return struct(
            array_compact(transform(spans, listed)).alias("spans"),
            sanitized.alias("sanitized_text"),
        )

    return bind_once(prefix_scan(array_prepend(spans["end"], 0), greatest), outcome)


def _extract_distinct_terms(text: Column) -> Column:
    return array_distinct(_extract_terms(lower(text)))


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(TERM_PATTERN), 0)
