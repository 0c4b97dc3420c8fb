import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from barhouse.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES
from barhouse.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    mutate_text,
    tokenize_normalized,
    generate_text,
    make_ngrams,
)


def brute_force_licenses(text, min_percent):
    words = tokenize_normalized(text)
    mentions = [
        (position, label)
        for name, label in LICENSE_NAMES.items()
        for position, ngram in enumerate(make_ngrams(words, len(name.split())))
        if " ".join(ngram) == name
    ]
    matches = []
    for notice, label in LICENSE_NOTICES.items():
        template = set(make_ngrams(tokenize_normalized(notice), 2))
        stride = 2 ** math.ceil(math.log2(len(tokenize_normalized(notice))))
        for start in range(0, len(words), stride):
            shared = template.intersection(
                pairwise(words[start : start + 2 * stride + 1])
            )
            if 100 * len(shared) >= min_percent * len(template):
                block = set(range(start, start + 2 * stride))
                matches.append((block, label, shared, len(shared) / len(template)))

    def is_superseded(block, label, shared, containment):
        return any(
            (
                other_containment > containment
                or (other_containment == containment and other_shared > shared)
            )
            and 2 * len(other_shared & shared) >= min(len(other_shared), len(shared))
            for other_block, other_label, other_shared, other_containment in matches
            if other_label != label and other_block & block
        )

    notices = {
        (min(match[0]), match[1], match[3], is_superseded(*match)) for match in matches
    }
    return len(words), tuple(sorted(mentions)), tuple(sorted(notices))


@pytest.mark.parametrize("min_percent", [50, 90])
def test_filters_retain_all_blocks_meeting_threshold(min_percent):
    rng = random.Random(0)
    notices = [
        mutate_text(notice, n % 4, n) for n, notice in enumerate([*LICENSE_NOTICES] * 4)
    ]
    texts = [
        f"{generate_text(text, rng.randrange(90))}\n{text} {generate_text(1, 40)}"
        for text in notices
    ]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    scanned_rows = scan_licenses(
        make_documents_df(rows), min_percent=min_percent
    ).collect()
    actual = Counter(
        (r.doc_id, r.n_words, tuple(r.mentions), tuple(r.notices)) for r in scanned_rows
    )
    assert actual == Counter(
        (row[0], *brute_force_licenses(row[1], min_percent)) for row in rows
    )


def test_combines_labels_from_notices_and_license_names():
    rewrapped_notice = (
        "Redistribution and use in source and\n * binary forms, with or without changes,\n"
        " * are permitted provided that the following conditions are met"
    )
    texts = [
        "Licensed under CC BY-NC 4.0.",
        rewrapped_notice,
        "cc\nBY, mit licensed, cc-by",
        "plain",
    ]
    rows = (
        scan_licenses(make_documents_df(enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in rows] == [
        ["cc-by", "cc-by-nc"],
        ["bsd"],
        ["cc-by"],
        [],
    ]
    assert [row.license_score for row in rows] == [1, 18 / 20, 0, 0]
    assert rows[2].mentions == [(0, "cc-by"), (4, "cc-by")]


GPL_HEADER_TEMPLATE = (
    "This library is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU {}General Public License as published by the Free Software Foundation; either "
    "version 2.1 of the License, or (at your option) any later version."
)
CC_NOTICE_TEMPLATE = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
NEAR_MISSES = {
    "All seats in the hall were reserved for the human rights lecture.": [],
    "The MIT student was released under bail and lost the driving license.": [],
    "The general public is free to use this version of the software under the terms.": [],
    CC_NOTICE_TEMPLATE.format(""): ["cc-by"],
    CC_NOTICE_TEMPLATE.format("-NoDerivatives"): ["cc-by-nd"],
    CC_NOTICE_TEMPLATE.format("-NonCommercial-NoDerivs"): ["cc-by-nc-nd"],
    CC_NOTICE_TEMPLATE.format("-NonCommercial-ShareAlike"): ["cc-by-nc-sa"],
    GPL_HEADER_TEMPLATE.format(""): ["gpl"],
    GPL_HEADER_TEMPLATE.format("Lesser "): ["lgpl"],
    f"{GPL_HEADER_TEMPLATE.format('Affero ')} All rights reserved.": [
        "agpl",
        "all-rights-reserved",
    ],
    f"{CC_NOTICE_TEMPLATE.format('-ShareAlike')} {generate_text(0, 70)} {CC_NOTICE_TEMPLATE.format('')}": [
        "cc-by",
        "cc-by-sa",
    ],
}


def test_prose_and_license_variants_have_no_false_positives_at_any_block_offset():
    texts = [
        (f"{generate_text(0, offset)} {text}", text)
        for text in NEAR_MISSES
        for offset in range(130)
    ]
    rows = scan_licenses(
        make_documents_df((0, text, None, case) for text, case in texts)
    ).collect()
    assert {(row.source, *row.licenses) for row in rows} == {
        (text, *labels) for text, labels in NEAR_MISSES.items()
    }


def test_adding_unrelated_template_does_not_affect_matches():
    docs_df = make_documents_df(
        enumerate(f"{generate_text(0, 50)} {text}" for text in NEAR_MISSES)
    )
    extended_notices = LICENSE_NOTICES | {generate_text("unrelated", 170): "made-up"}
    assert sorted(scan_licenses(docs_df, extended_notices).collect()) == sorted(
        scan_licenses(docs_df).collect()
    )


def test_finds_no_licenses_without_templates_or_names():
    row = scan_licenses(
        make_documents_df([(1, "MIT License")]), notices={"...": "x"}, names={}
    ).first()
    assert (row.n_words, row.licenses) == (2, [])
