"""Test PII detection against reference regexes, and redaction of terms that disclose an entity.

All addresses and numbers are synthetic.
"""

from __future__ import annotations

import math
import random
import re
from collections import defaultdict

from forumlake.llm.personal_data import KINDS, EntityKind, sanitise
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    with_extra_columns,
)
from tests.support import row_counts, make_df


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def is_card(match: str) -> bool:
    digits = extract_digits(match)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_spans(row) -> list[tuple]:
    return [(span.kind, span.start, span.end) for span in row.spans]


def test_entities_in_concatenated_fragments_match_reference_patterns(spark):
    fragments = [
        "ann@example.org",
        "a@b.c",
        "_x@y",
        "@",
        ".",
        " ",
        "-",
        "+",
        "😀",
        "é",
        "\n",
        "7",
    ]
    fragments += [
        "256",
        "10.0.0.1",
        "0255.1.1.1",
        "4111 1111 1111 1111",
        "000000000000",
    ]
    fragments += ["+1 (555) 010-0199"]
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(1500)),
    ]
    rows_by_id = collect_by_id(sanitise(make_docs_df(spark, texts)))
    for n, text in enumerate(texts):
        assert [
            span for span in get_spans(rows_by_id[n]) if span[0] != "term"
        ] == reference_spans(text), text
        assert reference_spans(text) or rows_by_id[n].sanitised_text == text


def test_very_long_runs_do_not_hang_or_overflow_the_stack(spark):
    runs = ["a" * 500_000, "1" * 200_000, "1-" * 100_000, "b@c" + ".d" * 50_000]
    texts = [f"{run}, z{n}@e.org" for n, run in enumerate(runs)]
    rows_by_id = collect_by_id(sanitise(make_docs_df(spark, texts), 0.95, min_texts=1))
    assert [len(rows_by_id[n].spans) for n in range(4)] == [2, 2, 100_001, 2]
    assert rows_by_id[2].sanitised_text == "[REDACTED]-" * 100_000 + ", [EMAIL]"
    assert rows_by_id[3].sanitised_text == "[EMAIL], [EMAIL]"


def test_disclosing_terms_are_generalised_or_redacted(spark, no_broadcast):
    # The address is in 3 of 48 documents. A term in those three, and in k documents overall, has a
    # disclosure score of 1 + ln(3 / k) / ln(16): 1 for k = 3, 0.90 for k = 4 and 0.82 for k = 5.
    pii_texts = [
        f"the Harpist of Zyxford ann@example.org likes cider and plums {n}"
        for n in "xyz"
    ]
    other_texts = ["the harbour likes cider and plums", "plums of the harbour"]
    other_texts += ["the harp of likes and cidre"] * 43
    rows_by_id = collect_by_id(
        sanitise(make_docs_df(spark, pii_texts + other_texts), 0.85, min_texts=2)
    )
    assert (
        rows_by_id[0].sanitised_text
        == "the Har* of [REDACTED] [EMAIL] likes cid* and plums x"
    )
    expected_spans = [
        ("term", 4, 11),
        ("term", 15, 22),
        ("email", 23, 38),
        ("term", 45, 50),
    ]
    assert get_spans(rows_by_id[0]) == expected_spans
    assert [rows_by_id[n].sanitised_text for n in range(3, 48)] == other_texts


def test_disclosing_terms_match_reference_across_association_strengths(spark):
    rng, texts = random.Random(5), []
    for _ in range(400):
        person_ids = rng.sample(range(12), rng.choice([0, 0, 1, 1, 2]))
        words = [f"p{n}@e.org" for n in person_ids] + [
            f"common{rng.randrange(30)}" for _ in range(4)
        ]
        # A person's trait also appears in unrelated texts, more often for higher person IDs.
        probabilities = [0.8 if n in person_ids else n / 200 for n in range(12)]
        words += [
            f"trait{n}"
            for n, probability in enumerate(probabilities)
            if rng.random() < probability
        ]
        texts.append(" ".join(words))
    texts += texts[:30]
    postings = defaultdict(set)
    for n, text in enumerate(texts):
        for word in text.split():
            postings[word].add(n)

    def discloses(term: str, entity: str) -> bool:
        shared_ids = postings[term] & postings[entity]
        inverse_freq = len(texts) / len(postings[entity])
        score = math.log(
            inverse_freq * len(shared_ids) / len(postings[term])
        ) / math.log(inverse_freq)
        return score >= 0.8 and len({texts[n] for n in shared_ids}) >= 2

    sanitised_terms = set()
    for n, row in collect_by_id(
        sanitise(make_docs_df(spark, texts), 0.8, min_texts=2)
    ).items():
        entities = [word for word in texts[n].split() if "@" in word]
        terms = [word for word in texts[n].split() if "@" not in word]
        actual = [
            texts[n][start:end] for kind, start, end in get_spans(row) if kind == "term"
        ]
        assert actual == [
            term for term in terms if any(discloses(term, e) for e in entities)
        ]
        sanitised_terms.update(actual)
    assert {"trait0", "trait1"} <= sanitised_terms <= {f"trait{n}" for n in range(11)}


def test_masks_term_that_only_occurs_with_entity(spark):
    texts = [
        "\ufeffask Quillfeather at 😀 ann@example.org",
        "ask quietly at home",
        "Zyxford",
    ]
    rows_by_id = collect_by_id(sanitise(make_docs_df(spark, texts), 0.95, min_texts=1))
    assert rows_by_id[0].sanitised_text == "\ufeffask Qui* at 😀 [EMAIL]"
    assert [rows_by_id[n].sanitised_text for n in (1, 2)] == texts[1:]


def test_defaults_redact_correlated_term_and_keep_single_occurrence_word(spark):
    pii_texts = [
        f"oboist ann@example.org {word}" for word in ("zyxford", "quillfeather", "wold")
    ]
    other_texts = ["an oboist", *["nothing of note"] * 60]
    rows_by_id = collect_by_id(sanitise(make_docs_df(spark, pii_texts + other_texts)))
    assert rows_by_id[0].sanitised_text == "[REDACTED] [EMAIL] zyxford"
    assert rows_by_id[3].sanitised_text == "an oboist"


def test_min_texts_ignores_duplicates_and_edge_case_rows_keep_columns(spark):
    text = "rare +4111111111119 or 10.0.0.1@e.org, said Quill"
    rows = [(1, text), (1, text), (None, text), (2, None), (3, ""), (4, "plain")]
    docs = with_extra_columns(
        make_df(spark, rows, DOCS_SCHEMA), "edits", "spans", "text_key"
    )
    result = sanitise(
        docs, min_texts=2, kinds=KINDS | {"name": EntityKind(r"\bQuill\b")}
    )
    masked = "rare [PHONE] or [EMAIL], said [NAME]"
    assert row_counts(result, "doc_id", "sanitised_text", "edits") == {
        (1, masked, "edits"): 2,
        (None, masked, "edits"): 1,
        **{(*row, "edits"): 1 for row in rows[3:]},
    }
    rows_by_id = collect_by_id(result)
    assert [span.kind for span in rows_by_id[1].spans] == [
        "phone",
        "card",
        "email",
        "ip",
        "name",
    ]
    assert rows_by_id[2].spans == []


def test_entity_in_every_document_has_no_disclosing_terms(spark):
    result = sanitise(make_docs_df(spark, ["same a@e.org x", "same a@e.org y"]))
    assert set(row_counts(result, "sanitised_text")) == {
        "same [EMAIL] x",
        "same [EMAIL] y",
    }


def test_empty_input_returns_empty_output(spark):
    assert sanitise(make_docs_df(spark, [])).isEmpty()
