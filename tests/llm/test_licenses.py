import random
import re

import pytest

from kerbflow.llm import queries
from kerbflow.llm.license_templates import (
    COMMON_NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from kerbflow.llm.licenses import find_licenses
from tests.llm.support import (
    assert_rows_equal,
    documents,
    lower,
    edge_case_rows,
    random_text,
    read_document_rows,
)
from tests.support import collect_rows


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force(text):
    """Return every occurrence of a common license name in the text."""
    tokens = split(text)
    tokenized_templates = [
        (template, split(template.wording)) for template in COMMON_NAME_TEMPLATES
    ]
    return [
        {
            "start": start,
            "template": template.name,
            "label": template.label,
            "score": 1.0,
        }
        for start in range(len(tokens))
        for template, name_tokens in tokenized_templates
        if tokens[start : start + len(name_tokens)] == name_tokens
    ]


def find_license_matches(spark, texts, templates):
    rows = sorted(
        collect_rows(find_licenses(documents(spark, list(enumerate(texts))), templates))
    )
    return [matches for _, _, matches in rows]


def test_finds_all_license_names_without_crossing_document_boundaries(spark):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mit",
        "License",
        "license",
        "apache",
        "general",
        "public",
        "General Public",
        "licenseé",
        "x1",
    ]
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice(" -\n,_")
            for _ in range(rng.randrange(15))
        )
        for _ in range(400)
    ]
    rows = edge_case_rows() + list(enumerate(texts))
    expected = [(doc_id, len(split(text)), brute_force(text)) for doc_id, text in rows]
    assert_rows_equal(
        find_licenses(documents(spark, rows), COMMON_NAME_TEMPLATES), expected
    )


def test_each_notice_matches_only_its_own_template(spark):
    texts = [
        f"{random_text(1, 30)}\n# {notice.wording}\n{random_text(2, 30)}"
        for notice in NOTICE_TEMPLATES
    ]
    actual = [
        [(match["template"], match["score"]) for match in matches]
        for matches in find_license_matches(spark, texts, NOTICE_TEMPLATES)
    ]
    assert actual == [[(notice.name, 1.0)] for notice in NOTICE_TEMPLATES]


def test_notice_match_tolerates_edits_but_requires_key_phrases_and_word_order(spark):
    notice = NOTICE_TEMPLATES[0].wording
    edited = notice.replace("any person", "any natural or legal person").replace(
        "associated ", ""
    )
    without_key_phrase = notice.replace("free of charge", "of free charge")
    head, _, tail = notice.partition("}, to")
    reordered = f"{head} {' '.join(reversed(tail.split()))}"
    [match], *other_matches = find_license_matches(
        spark, [f"Copyright: {edited}", without_key_phrase, reordered], NOTICE_TEMPLATES
    )
    assert (match["label"], match["start"]) == ("mit", 1)
    assert 0.8 <= match["score"] < 1
    assert other_matches == [[], []]


def test_score_weights_words_by_corpus_rarity(spark):
    template = LicenseTemplate("own", "own", "{own terms} common rare", min_score=0.1)
    texts = ["own terms common x", "own terms x rare", *["common"] * 50]
    [match_without_rare], [match_without_common], *_ = find_license_matches(
        spark, texts, [template]
    )
    assert match_without_rare["score"] < 0.7 < 0.9 < match_without_common["score"]


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert_rows_equal(find_licenses(documents(spark, [])), [])
    with pytest.raises(ValueError, match="key phrase"):
        find_licenses(
            documents(spark, []), [LicenseTemplate("own", "own", "no braces")]
        )


def test_license_scan_matches_brute_force_on_sample_data(spark, sample):
    def summarize_matches(text):
        matches = brute_force(text)
        starts = [match["start"] for match in matches]
        labels = sorted({match["label"] for match in matches})
        return (
            len(split(text)),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )

    result_df = queries.license_scan(spark, sample)
    assert_rows_equal(
        result_df.drop("labels", "score"),
        [
            (doc_id, *summarize_matches(text))
            for doc_id, text in read_document_rows(sample)
        ],
    )
    for base_labels, labels, score in collect_rows(
        result_df.select("base_labels", "labels", "score")
    ):
        assert set(filter(None, base_labels.split(","))) <= set(labels.split(","))
        assert 0.8 <= score <= 1 if labels else score == 0
