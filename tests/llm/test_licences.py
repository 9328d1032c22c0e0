"""Tests for licence detection. The copyright holders and custom licences are fictional."""

import textwrap

from showtally.llm.licence_texts import FULL_TEXTS, MIT, load_long_texts
from showtally.llm.licences import scan_licences, load_standard_licences
from showtally.llm.queries import document_licences
from showtally.llm.tables import load
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import make_df, tuples

LICENCE_BY_NOTICE = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_matches_reformatted_licences_but_not_modified_terms(spark):
    rewrapped = textwrap.indent(textwrap.fill(MIT, 40), " * ").replace("\n", "\r\n")
    spelling_variant = (
        MIT.upper().replace("SUBLICENSE", "SUB-LICENCE").replace('"', "“")
    )
    bsd = FULL_TEXTS["BSD-3-Clause"].replace("1.", "*").replace("2.", "(b)")
    no_match = ([], None, False)
    cases = {
        f"The MIT Licence\n\nCopyright (c) 2020 A. Holder\n{MIT}": (
            ["MIT"],
            "permissive",
            True,
        ),
        f"/* © 1999 Someone\n{rewrapped}\n */": (["MIT"], "permissive", True),
        spelling_variant: (["MIT"], "permissive", True),
        f"Copyright 2001 Holder.\nAll rights reserved.\n{bsd.replace('HOLDER OR', 'OWNER OR')}": (
            ["BSD-3-Clause"],
            "permissive",
            True,
        ),
        FULL_TEXTS["ISC"]: (["ISC"], "permissive", True),
        "code\n# SPDX-License-Identifier: GPL-2.0\nreleased under the MIT licence": (
            ["GPL-2.0", "MIT"],
            "copyleft",
            False,
        ),
        "Text.\nCopyright © 2024 Holder. All Rights Reserved.": (
            ["LicenseRef-All-Rights-Reserved"],
            "restricted",
            False,
        ),
        "word " * 400_000 + "\nLicense: CC0": (["CC0-1.0"], "permissive", False),
        MIT.replace("without restriction", "with restriction"): no_match,
        MIT + "The Software shall be used for Good.": no_match,
        "It was never released under the MIT License.": no_match,
        "...": no_match,
        "": no_match,
        None: no_match,
    }
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(cases)] * 2), "kind", "digest"
    )
    actual = tuples(scan_licences(docs, load_standard_licences(spark)))
    assert actual == [(n, *expected) for n, expected in enumerate(cases.values())]


def test_matches_full_text_of_long_licences(spark):
    texts = load_long_texts()
    names = [
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    apache = texts["Apache-2.0"]
    cases = {texts[name]: [name] for name in names} | {
        apache.partition("APPENDIX")[0]: ["Apache-2.0"],
        apache.replace("[yyyy] [name of copyright owner]", "2020 A. Holder"): [
            "Apache-2.0"
        ],
        # This change to the licence terms is fictional.
        apache.replace("irrevocable", "revocable"): [],
    }
    result = scan_licences(
        documents(spark, [*enumerate(cases)]), load_standard_licences(spark)
    )
    expected = [
        (n, licences, bool(licences)) for n, licences in enumerate(cases.values())
    ]
    assert tuples(result, "doc_id", "licences", "is_licence_text") == expected


def test_supports_any_number_of_custom_licences(spark, any_limits):
    rows = [(f"House-{n}", "restricted", f"House rule {n % 5}") for n in range(6)]
    custom_licences = make_df(
        spark, "licence string, kind string, text string", [*rows, ("None", None, None)]
    )
    docs = documents(spark, [(1, "HOUSE RULE 0!"), (None, "house\nrule 3"), (3, None)])
    actual = tuples(scan_licences(docs, custom_licences), "doc_id", "licences")
    assert actual == [(None, ["House-3"]), (1, ["House-0", "House-5"]), (3, [])]
    assert scan_licences(documents(spark, []), custom_licences).isEmpty()


def test_document_licences_detects_notices_in_corpus(spark, datasets):
    rows = tuples(load(spark, datasets["sf0.01"], "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            sorted(
                {
                    LICENCE_BY_NOTICE[line]
                    for line in body.split("\n")
                    if line in LICENCE_BY_NOTICE
                }
            ),
        )
        for doc_id, body in rows
    ]
    assert (
        tuples(document_licences(spark, datasets["sf0.01"]), "doc_id", "licences")
        == expected
    )
    assert {name for _, names in expected for name in names} == set(
        LICENCE_BY_NOTICE.values()
    )
