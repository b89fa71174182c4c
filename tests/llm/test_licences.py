import pytest

from corpus import with_repeats_and_null_ids
from trellis.llm.licences import TEMPLATES, LicenceScanner, find_licences


def test_notices_are_told_apart_by_wording():
    scanner = LicenceScanner(TEMPLATES, 0.1)
    filler = "Some words about nothing in particular.\n" * 40
    for licence, texts in TEMPLATES.items():
        for text in texts:
            found = scanner.scan(filler + text + "\n" + filler)
            assert [notice[0] for notice in found] == [licence]
            assert found[0][1] == len(filler) and found[0][4:] == (0, 0)
    assert scanner.scan("The licence fee is due. We license nothing under the sun.") == []


def test_changed_words_are_counted():
    text = TEMPLATES["MPL-2.0"][0].replace("Source Code Form", "Source Form")
    (notice,) = LicenceScanner(TEMPLATES, 0.1).scan(text)
    assert notice[0] == "MPL-2.0" and notice[4] == 1


def test_every_notice_of_a_list_is_found():
    texts = {licence: texts[-1] for licence, texts in TEMPLATES.items()}
    found = LicenceScanner(TEMPLATES, 0.1).scan("\n\n".join(texts.values()))
    assert [notice[0] for notice in found] == list(texts)


def test_a_changed_copy_beside_an_exact_one_is_found():
    text = TEMPLATES["MPL-2.0"][0]
    for word in ("Source", "Form", "subject", "terms"):
        found = LicenceScanner(TEMPLATES, 0.1).scan(f"{text}\nSome other words.\n{text.replace(word, 'other')}")
        assert [(notice[0], notice[4]) for notice in found] == [("MPL-2.0", 0), ("MPL-2.0", 1)]


def test_licences_of_one_family_are_told_apart():
    scanner = LicenceScanner(TEMPLATES, 0.1)
    lesser = TEMPLATES["LGPL-2.1-or-later"][0].replace("This program", "This library")
    assert [notice[0] for notice in scanner.scan(lesser)] == ["LGPL-2.1-or-later"]
    assert scanner.scan(TEMPLATES["GPL-3.0-or-later"][0].replace("version 3", "version 7")) == []
    for licence in ("BSD-2-Clause", "BSD-3-Clause"):
        numbered = TEMPLATES[licence][0].replace("Redistributions of", "1. Redistributions of").replace(
            "Redistributions in", "2. Redistributions in").replace("Neither", "3. Neither")
        assert [notice[0] for notice in scanner.scan(numbered)] == [licence]


def test_odd_rows(docs, no_docs):
    many = with_repeats_and_null_ids(docs)
    assert find_licences(many).filter("size(licences) > 0").count() == 0
    assert find_licences(no_docs).count() == 0


@pytest.mark.parametrize("text, licence", [
    ("This project is licensed under the MIT License.", "MIT"), ("Licensed under the Apache License 2.0", "Apache-2.0"),
    ("It uses the GNU General Public License v3.0 terms", "GPL-3.0"), ("Photos are licensed under CC BY-SA 3.0 here", "CC-BY-SA-3.0"),
    ("// SPDX-License-Identifier: MIT\nint main() {}", "MIT"), ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", "ISC"),
    ("A license to kill, and the MIT campus", None)])
def test_everyday_wordings(text, licence):
    found = [notice[0] for notice in LicenceScanner(TEMPLATES, 0.1).scan(text)]
    assert found == ([licence] if licence else [])
