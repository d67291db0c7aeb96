"""Tests for license scanning on notices embedded in synthetic text. The modified notices are also synthetic."""

import random
import textwrap

import pytest

from leadloom.llm.license_templates import (
    BSD_CONDITIONS,
    TRIGGER_WORDS,
    NOTICES,
    TEMPLATES,
    Template,
)
from leadloom.llm.licenses import LicenseScanner, align, scan_licenses
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

SCANNER = LicenseScanner(TEMPLATES, TRIGGER_WORDS)
MIT = next(template.text for template in NOTICES if template.license == "MIT")


def scan_notices(text):
    return [
        (name, confirmed, differences)
        for name, confirmed, *_, differences in SCANNER.notices(text)
    ]


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_word in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_word in enumerate(target):
            costs.append(
                min(
                    prev_costs[column] + (source_word != target_word),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_alignment_minimises_edit_distance_over_all_spans():
    rng = random.Random(1)
    for _ in range(100):
        template, block = rng.choices("abc", k=4), rng.choices("abcd", k=7)
        alignment = align(template, block)
        min_distance = min(
            edit_distance(template, block[start:stop])
            for stop in range(8)
            for start in range(stop + 1)
        )
        assert (
            alignment.edits
            == min_distance
            == edit_distance(template, block[alignment.start : alignment.stop])
        )


def test_detects_every_template_in_wrapped_comment():
    rng = random.Random(2)
    for template in TEMPLATES:
        wrapped = textwrap.indent(textwrap.fill(template.text.upper(), 40), " * ")
        assert scan_notices(
            f"{random_text(rng, 30)}\n{wrapped} {random_text(rng, 30)}"
        ) == [(template.license, True, "")]


def test_compression_ranks_matching_template_first():
    for index in range(len(NOTICES)):
        assert SCANNER.ranking(SCANNER.wordings[index])[0][0] == index


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            MIT.replace("person", "individual"),
            [("MIT", True, "-person +individual -persons +individuals")],
        ),
        (MIT.replace("hereby granted", "hereby not granted"), [("MIT", False, "+not")]),
        (
            "Licensed under the GNU General Public License, version 2.",
            [("GPL-2.0", True, "")],
        ),
        (
            "Licensed under the Apache License, Version 1.1.",
            [("Apache-2.0", False, "-2.0")],
        ),
        ("This is not released under the MIT License.", [("MIT", False, "+not")]),
        ("A driving license was released, and a table reserved with permission.", []),
    ],
)
def test_word_diff_confirms_or_rejects_best_match(text, expected):
    assert scan_notices(text) == expected


def test_reports_each_adjacent_and_repeated_notice():
    text = f"All rights reserved. {BSD_CONDITIONS} Licensed under CC BY-NC 4.0. " * 3
    assert [name for name, *_ in scan_notices(text)] == [
        "All-Rights-Reserved",
        "BSD-2-Clause",
        "CC-BY-NC-4.0",
    ] * 3


def test_custom_templates_break_ties_and_require_trigger_word():
    templates = [
        Template(name, "Share this text with anyone you like")
        for name in ("First", "Twin")
    ]
    assert [
        row[0]
        for row in LicenseScanner(templates, ["share"]).notices(templates[0].text)
    ] == ["First"]
    with pytest.raises(ValueError, match="cue"):
        LicenseScanner(templates, TRIGGER_WORDS)


def test_handles_edge_cases_and_notice_at_end_of_long_text(spark):
    notice = "Released under the MIT License"
    prefix = f"🌱 {edge_case_texts()[-1]}\n"
    rows = [
        *enumerate(edge_case_texts()),
        (20, prefix + notice),
        (None, notice),
        (None, notice),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, rows), "license", "start"
        )
    )
    assert collect_rows(result_df, "doc_id", "license", "start", "end", "notice") == [
        (20, "MIT", len(prefix), len(prefix + notice), notice),
        *[(None, "MIT", 0, len(notice), notice)] * 2,
    ]
    assert scan_licenses(make_corpus(spark, [])).collect() == []
