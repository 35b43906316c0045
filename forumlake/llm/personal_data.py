"""Detect and redact personal data (PII) and the terms that could re-identify it after masking.

Protected entities are detected with regular expressions. The rest follows Sanchez and Batet
(C-sanitized, 2016): a term discloses the fraction PMI(entity, term) / IC(entity) of an entity's
information, with probabilities estimated from document frequencies in the corpus. This ratio is 0
for an unrelated term and 1 for a term that only occurs with the entity. A term that reaches the
disclosure threshold is generalised to its prefix if that is safe, and is redacted otherwise.

Only texts that contain an entity are shuffled, and each only once regardless of duplicates.
"""

from __future__ import annotations

import codecs
import operator
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.columns import (
    stash_input_columns,
    with_columns_evaluated_once,
    extract_matches,
    restore_input_columns,
    text_or_empty,
)
from forumlake.llm.staging import prompt_shuffle_cleanup
from forumlake.operators.joins import lookup_join
from forumlake.storage.scratch import materialize, temporary_folder

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_GENERALISED_PREFIX_LENGTH = 3
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


@dataclass(frozen=True)
class EntityKind:
    """Detection rule for one entity kind. Every match contains `needle`, a cheap prefilter."""

    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    needle: str = ""

    def searched(self, text: Column) -> Column:
        return F.when(text.contains(self.needle), text)


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return match.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.reverse(extract_matches(match, "[0-9]")), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(match)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone_number(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers don't affect what matches. They keep matching time
# linear and stack depth constant when a text contains a very long run of letters, digits or dots.
KINDS = {
    "email": EntityKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needle="@",
    ),
    "ip": EntityKind(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": EntityKind(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": EntityKind(r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, needle="+"),
}


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.85,
    *,
    min_texts: int = 2,
    kinds: Mapping[str, EntityKind] = KINDS,
) -> DataFrame:
    """Add `spans` and `sanitised_text` columns to the documents.

    A span is a struct of `kind`, `start` and `end`, as zero-based, end-exclusive code point
    offsets. Spans are sorted by start, then by the order of `kinds`. Each kind is matched
    independently, so spans may overlap. A disclosing term not inside another span has kind `term`.

    In the sanitised text, an entity is replaced by its kind, such as `[EMAIL]`, and a term by its
    first three letters plus `*`, or by `[REDACTED]`. A term is sanitised only in documents that
    contain an entity it discloses, and is left unchanged elsewhere.

    A null text has no spans and stays null. Duplicate texts and rows get identical results, and
    count towards probabilities but not towards `min_texts`. An entity that appears in every
    document has no information to disclose. Empty input gives an empty result. Texts are never
    truncated, and other columns pass through regardless of their names.

    Args:
        max_disclosure: Sanitise a term if its disclosure ratio for an entity is at least this.
        min_texts: Minimum number of distinct texts in which a term and an entity must co-occur.
            With 1, a term unique to the entity's text discloses it, since searching for the term
            finds that text. This is the safest setting, but it also redacts every rare word. On
            synthetic traits injected next to people, the defaults give about 99% recall and about
            90% precision.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    with prompt_shuffle_cleanup(spark), temporary_folder(spark, "entities") as tmp_dir:
        pii_texts = materialize(
            _find_texts_with_entities(texts, kinds), f"{tmp_dir}/bearers"
        )
        entities = materialize(
            _extract_entities(pii_texts, kinds), f"{tmp_dir}/entities"
        )
        doc_freqs = (
            _explode_term_forms(texts).groupBy("form").agg(F.count("*").alias("n_form"))
        )
        doc_freqs = materialize(doc_freqs, f"{tmp_dir}/usage")
        cooccurrences = materialize(
            _find_cooccurrences(pii_texts, entities, min_texts), f"{tmp_dir}/meetings"
        )
        disclosing_forms = _find_disclosing_forms(
            cooccurrences, doc_freqs, texts.count(), max_disclosure, min_texts
        )
        term_spans = _find_disclosing_term_spans(
            pii_texts,
            materialize(disclosing_forms, f"{tmp_dir}/disclosing"),
            len(kinds),
        )
        edits = materialize(
            _collect_edits(entities.drop("entity").unionByName(term_spans))
        )

    text = F.col("text")
    docs_with_edits = lookup_join(
        stash_input_columns(docs, text=text, text_key=_text_key()),
        edits,
        "text_key",
        "left",
    )
    spans = F.transform(
        "edits", lambda edit: edit.dropFields("order", "covered", "replacement")
    )
    return restore_input_columns(
        docs_with_edits,
        spans=F.coalesce(spans, F.array()),
        sanitised_text=F.when(F.isnull("edits"), text).otherwise(
            _apply_edits(text, F.col("edits"))
        ),
    )


def _text_key() -> Column:
    return F.unhex(F.md5("text"))


def _find_texts_with_entities(
    texts: DataFrame, kinds: Mapping[str, EntityKind]
) -> DataFrame:
    """Return `(text, copies, text_key)` for each distinct text that contains an entity."""
    conditions = (
        F.exists(
            extract_matches(kind.searched(F.col("text")), kind.pattern),
            _as_unary(kind.is_valid),
        )
        for kind in kinds.values()
    )
    pii_texts = texts.where(reduce(operator.or_, conditions))
    return pii_texts.groupBy("text").agg(
        F.count("*").alias("copies"), _text_key().alias("text_key")
    )


def _as_unary(predicate: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """Wrap a predicate so that Spark doesn't pass the array index to an optional parameter."""
    return lambda match: predicate(match)


def _locate_matches(texts: DataFrame, kinds: list[EntityKind]) -> DataFrame:
    """Return `(text_key, order, match, start, end)`, where `order` is the index into `kinds`.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """
    matches_by_kind = [
        F.arrays_zip(
            F.split(kind.searched(F.col("text")), kind.pattern).alias("gap"),
            extract_matches(kind.searched(F.col("text")), kind.pattern).alias("match"),
        )
        for kind in kinds
    ]
    offset_window = Window.partitionBy("text_key", "order").orderBy("place")
    return (
        texts.select(
            "text_key", F.posexplode(F.array(*matches_by_kind)).alias("order", "pieces")
        )
        .select("text_key", "order", F.posexplode("pieces").alias("place", "piece"))
        .select(
            "text_key",
            "order",
            "place",
            "piece.match",
            F.length("piece.gap").alias("gap"),
        )
        .dropna(subset="match")
        .withColumn(
            "end",
            F.sum(F.col("gap") + F.length("match")).over(offset_window).cast("int"),
        )
        .withColumn("start", F.col("end") - F.length("match"))
    )


def _extract_entities(
    pii_texts: DataFrame, kinds: Mapping[str, EntityKind]
) -> DataFrame:
    order, match = F.col("order"), F.col("match")
    checks = (
        F.when(order == i, kind.is_valid(match))
        for i, kind in enumerate(kinds.values())
    )
    kind = F.lit(list(kinds))[order]
    return (
        _locate_matches(pii_texts, list(kinds.values()))
        .where(F.coalesce(*checks))
        .select(
            *("text_key", "start", "end", "order"),
            kind.alias("kind"),
            F.concat(F.lit("["), F.upper(kind), F.lit("]")).alias("replacement"),
            F.xxhash64(order, F.lower(match)).alias("entity"),
        )
    )


def _generalise_term(term: Column) -> Column:
    return F.concat(F.substring(term, 1, _GENERALISED_PREFIX_LENGTH), F.lit("*"))


def _explode_term_forms(texts: DataFrame) -> DataFrame:
    """Explode `text` into one hashed `form` row per distinct term or generalised term."""
    lowercase_terms = F.transform(
        F.array_distinct(extract_matches("text", _TERM_PATTERN)),
        lambda term: F.lower(term),
    )
    tokenised = with_columns_evaluated_once(texts, terms=lowercase_terms)
    forms = F.array_union(
        F.transform("terms", lambda term: F.xxhash64(term)),
        F.transform("terms", lambda term: F.xxhash64(_generalise_term(term))),
    )
    return tokenised.withColumn("form", F.explode(forms)).drop("text", "terms")


def _find_cooccurrences(
    pii_texts: DataFrame, entities: DataFrame, min_texts: int
) -> DataFrame:
    """Return `(text_key, copies, entity, n_entity, form)` for entities in `min_texts`+ texts.

    Entities that occur in exactly the same texts have the same counts, so only one representative
    is kept. This avoids a cross product of addresses and terms for long, often copied lists.
    """
    mentions = entities.select("text_key", "entity").distinct()
    mentions = materialize(
        mentions.join(pii_texts.select("text_key", "copies"), "text_key")
    )
    representatives = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("n_entity"),
            F.count("*").alias("n_texts"),
            F.bit_xor(F.xxhash64("text_key")).alias("texts"),
        )
        .where(F.col("n_texts") >= min_texts)
        .groupBy("texts", "n_entity")
        .agg(F.min("entity").alias("entity"))
    )
    entities_by_text = (
        lookup_join(mentions, representatives, "entity")
        .groupBy("text_key")
        .agg(F.collect_list(F.struct("entity", "n_entity")).alias("entities"))
    )
    forms = _explode_term_forms(pii_texts.join(entities_by_text, "text_key"))
    return forms.select("text_key", "copies", F.inline("entities"), "form")


def _find_disclosing_forms(
    cooccurrences: DataFrame,
    doc_freqs: DataFrame,
    n_docs: int,
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """Return `(text_key, form)` for forms that reach `max_disclosure` for an entity in the text."""

    def is_disclosing(joint_count_col: str) -> Column:
        information_content = F.log(n_docs / F.col("n_entity"))
        pmi = information_content + F.log(F.col(joint_count_col) / F.col("n_form"))
        return (information_content > 0) & (pmi >= information_content * max_disclosure)

    # Prune early: most forms are too frequent to disclose an entity even if all its documents
    # contained them.
    candidates = lookup_join(cooccurrences, doc_freqs, "form").where(
        is_disclosing("n_entity")
    )
    candidates = materialize(
        candidates.withColumn("pair", F.xxhash64("entity", "form")).drop("entity")
    )
    disclosing_pairs = (
        candidates.groupBy("pair", "n_entity", "n_form")
        .agg(F.sum("copies").alias("n_both"), F.count("*").alias("n_texts"))
        .where((F.col("n_texts") >= min_texts) & is_disclosing("n_both"))
    )
    confirmed = lookup_join(
        candidates, disclosing_pairs.select("pair"), "pair", "left_semi"
    )
    return confirmed.select("text_key", "form").distinct()


def _find_disclosing_term_spans(
    pii_texts: DataFrame, disclosing_forms: DataFrame, order: int
) -> DataFrame:
    term = F.lower("match")
    affected_texts = pii_texts.join(disclosing_forms, "text_key", "left_semi")
    disclosing_prefixes = disclosing_forms.toDF("text_key", "general").withColumn(
        "still_risky", F.lit(True)
    )
    can_generalise = F.isnull("still_risky") & (
        F.length("match") > _GENERALISED_PREFIX_LENGTH
    )
    replacement = F.when(can_generalise, _generalise_term(F.col("match"))).otherwise(
        "[REDACTED]"
    )
    return (
        _locate_matches(affected_texts, [EntityKind(_TERM_PATTERN)])
        .withColumns(
            {"form": F.xxhash64(term), "general": F.xxhash64(_generalise_term(term))}
        )
        .join(disclosing_forms, ["text_key", "form"], "left_semi")
        .join(disclosing_prefixes, ["text_key", "general"], "left")
        .select(
            *("text_key", "start", "end"),
            F.lit(order).alias("order"),
            F.lit("term").alias("kind"),
            replacement.alias("replacement"),
        )
    )


def _collect_edits(spans: DataFrame) -> DataFrame:
    """Collect each text's spans in order. `covered` is the maximum end offset of earlier spans."""
    window = Window.partitionBy("text_key").orderBy("start", "order")
    max_prev_end = F.zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    edit = F.struct("start", "order", "kind", "end", "covered", "replacement")
    return (
        spans.withColumn("covered", max_prev_end)
        .where((F.col("kind") != "term") | (F.col("end") > F.col("covered")))
        .groupBy("text_key")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply the replacements, slicing the text as UTF-32 for constant-time offset lookups."""

    def replace_spans(utf32_text: Column) -> Column:
        def render_edit(edit: Column) -> Column:
            gap = utf32_text.substr(
                edit["covered"] * 4 + 1, (edit["start"] - edit["covered"]) * 4
            )
            gap_text = F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), gap), "UTF-32")
            return F.when(
                edit["end"] > edit["covered"], F.concat(gap_text, edit["replacement"])
            )

        return F.array_join(F.transform(edits, render_edit), "")

    suffix = F.substr(text, F.array_max(edits["end"]) + 1)
    return F.concat(
        F.transform(F.array(F.encode(text, "UTF-32")), replace_spans)[0], suffix
    )
