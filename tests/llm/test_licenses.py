from itertools import combinations, pairwise

from hypothesis import given
from hypothesis import strategies as st

from tallystream.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from tallystream.llm.licenses import scan_licenses
from tallystream.llm.patience import align
from tests.llm.corpora import documents, many_examples, generate_prose
from tests.support import assert_same_rows, collect_rows


def scan(spark, texts, **options):
    return sorted(
        scan_licenses(documents(spark, list(enumerate(texts))), **options).collect()
    )


@many_examples
@given(st.permutations(range(8)))
def test_unique_words_align_as_a_longest_increasing_subsequence(text):
    max_length = max(
        size
        for size in range(9)
        for subseq in combinations(text, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(align(text, range(8))) == max_length


@many_examples
@given(st.text("abcdefg", max_size=25), st.text("abcdefg", max_size=25))
def test_alignment_is_a_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(
        text[text_idx] == template[template_idx] for text_idx, template_idx in pairs
    )
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )


def test_repeated_words_align_between_unique_anchors():
    assert align("A-t-B-t-C", "AtBtC") == [(0, 0), (2, 1), (4, 2), (6, 3), (8, 4)]


def test_distinguishes_similar_license_templates(spark):
    rows = scan(
        spark,
        [
            f"{generate_prose(40, 1)}\n{template.text.upper()}\n{generate_prose(40, 2)}"
            for template in COMMON_LICENSES
        ],
    )
    actual = [
        [(match.license, match.coverage) for match in row.matches] for row in rows
    ]
    assert actual == [[(template.license, 1.0)] for template in COMMON_LICENSES]


def test_partially_matches_edited_license_and_ignores_fragments_and_similar_wording(
    spark,
):
    mit_text = COMMON_LICENSES[0].text
    edited_text = mit_text.replace("free of charge", "gratis").replace(
        "any person", "any natural or legal person"
    )
    reversed_text = " ".join(reversed(mit_text.split()))
    edited_row, *other_rows = scan(
        spark,
        [
            edited_text,
            mit_text[:300],
            reversed_text,
            "Released under the ACME License.",
            "All rights.",
        ],
    )
    assert edited_row.license == "MIT"
    assert 0.95 < edited_row.coverage < 1
    assert [row.matches for row in other_rows] == [[]] * 4


def test_spans_cover_each_repeated_notice_at_end_of_long_text(spark):
    text = (
        generate_prose(100_000, 3)
        + " 𝄞 "
        + "All rights reserved. " * 3
        + "Licensed under CC BY-NC 4.0"
    )
    (row,) = scan(spark, [text])
    assert [text[match.start : match.end] for match in row.matches] == [
        "Licensed under CC BY-NC 4.0",
        *["All rights reserved"] * 3,
    ]


def test_handles_custom_templates_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Take it, it's yours!"),
        (3, "Take it, it's yours!"),
        (None, "yours"),
    ]
    result_df = scan_licenses(
        documents(spark, rows), [LicenseTemplate("Gift", "take it it's yours")]
    )
    expected = [
        (1, None, 0.0),
        (2, None, 0.0),
        (3, "Gift", 1.0),
        (3, "Gift", 1.0),
        (None, None, 0.0),
    ]
    assert_same_rows(result_df.drop("matches"), expected)
    assert collect_rows(scan_licenses(documents(spark, []))) == []
