"""Languages, credentials, licence notices and URL verdicts on rows made up for these tests."""

import hashlib
import random
import re

import pytest

from layerflow.llm import language, licenses, secrets, urls


def invented(pick: random.Random, syllables: str, count: int) -> str:
    parts = syllables.split()
    return " ".join("".join(pick.choices(parts, k=pick.randint(1, 4))) for _ in range(count))


SYLLABLES = {"xa": "ka lo mi tu ne ra", "xb": "str eng cht oll iff ard", "xc": "éa üo ñi ça ßu øy"}


def test_language_of_held_out_texts(spark):
    pick = random.Random(1)
    rows = [(i, invented(pick, SYLLABLES[lang], pick.randint(5, 60)), lang) for i in range(240) for lang in [list(SYLLABLES)[i % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "xa"), (901, "kalo", None)], "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 4 > 0"))
    assert set(model.languages) == set(SYLLABLES)
    found = {r.doc_id: r for r in language.identify(docs.where("doc_id % 4 = 0"), model).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, _, lang in rows if i % 4 == 0)
    assert not any(found[i].rejected for i, *_ in rows if i % 4 == 0)


def test_texts_in_a_language_not_learned_are_rejected(spark):
    pick = random.Random(4)
    syllables = {**SYLLABLES, "xd": "wop zek vyg quj hib pax"}
    known = [(i, invented(pick, syllables[x], 1 if i % 10 == 0 else pick.randint(5, 80)), x) for i in range(600) for x in [list(SYLLABLES)[i % 3]]]
    other = [(i, invented(pick, syllables["xd"], pick.randint(20, 80)) + " kalo", "xd") for i in range(1000, 1050)]
    docs = spark.createDataFrame([*known, *other], "doc_id long, text string, lang string")
    model = language.fit(docs.where("lang != 'xd' and doc_id % 4 > 0"))
    rejected = {r.doc_id for r in language.identify(docs.where("lang = 'xd' or doc_id % 4 = 0"), model).collect() if r.rejected}
    assert rejected == {i for i, *_ in other}


@pytest.mark.parametrize("text", [None, "", "  \n", "12 345 -- !"])
def test_texts_without_letters_have_no_language(spark, text):
    docs = spark.createDataFrame([(1, "abc def", "xa")], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(2, text)], "doc_id long, text string")
    assert language.identify(odd, language.fit(docs)).first()[1:] == ("und", 0.0, True)


def test_a_model_of_no_rows_rejects_everything(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    assert language.identify(docs, language.fit(docs)).first().lang_pred == "und"


# None of these credentials is real: they are made up for the tests.
KEYS = ["".join(random.Random(i).choices("0123456789abcdef", k=32)) for i in range(80)]


def test_base_spans():
    text = f'é Password: "hunter2x" token=abc secret = {KEYS[0]} AKIA{"Q7" * 8} AKIAQ7 {KEYS[1]}'
    assign = [m.span() for m in re.finditer(r'Password: "hunter2x|secret = [0-9a-f]+', text)]
    access = re.search(r"AKIA\w{16}", text).span()
    hexes = [re.search(k, text).span() for k in KEYS[:2]]
    expected = [("assign", *assign[0]), ("assign", *assign[1]), ("hex", *hexes[0]), ("access", *access), ("hex", *hexes[1])]
    assert secrets.base_spans(text) == expected


def test_a_short_value_still_takes_up_its_text():
    assert secrets.base_spans("password: token:abcdef") == []
    assert secrets.base_spans("to\u212Aen=abcdefg") == []  # the Kelvin sign is not the letter k


def test_learned_formats(spark):
    docs = spark.createDataFrame([(i, f"x token={k} y") for i, k in enumerate(KEYS)] + [(99, None)], "doc_id long, text string")
    formats = secrets.learn_formats(docs)
    assert sum(formats.accepts(k) for k in KEYS) >= 0.9 * len(KEYS)
    assert formats.states < 20
    fresh = KEYS[5][:22]  # too short for the fixed pattern
    others = spark.createDataFrame([(1, f"see {fresh}!"), (2, "thisisoneverylongword2"), (3, None)], docs.schema)
    rows = {r.doc_id: r for r in secrets.find_secrets(others.selectExpr("*", "1 as spans"), formats).collect()}
    assert [rows[i].spans for i in (1, 2, 3)] == ["format:4:26", "", ""]
    cleaned = secrets.remove_secrets(others.selectExpr("'x' as spans", "*"), formats).collect()
    assert list(map(tuple, cleaned)) == [("x", 1, f"see {secrets.PLACEHOLDER}!"), ("x", 2, "thisisoneverylongword2"), ("x", 3, None)]
    assert rows[1].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_without_examples_nothing_is_accepted(spark):
    formats = secrets.learn_formats(spark.createDataFrame([(None,)], "text string"))
    assert not formats.accepts(KEYS[0]) and secrets.all_spans("a1" * 10, formats) == []


def test_license_notices_match_a_full_comparison(spark):
    pick = random.Random(2)
    notices = [text for _, text in licenses.NOTICES]
    lines = notices + [" ".join(pick.sample(x.split(), k=max(1, len(x.split()) - pick.randint(0, 3)))) for x in notices * 8]
    templates = licenses.Templates()
    bags = [(name, licenses.Counter(licenses.pairwise(licenses.words(text)))) for name, text in licenses.NOTICES]
    for line in lines:
        own = licenses.Counter(licenses.pairwise(licenses.words(line)))
        best = max(((licenses.dice(own, bag), name) for name, bag in bags if own), default=(0, None))
        assert templates.match(licenses.words(line)) == (best if best[0] >= licenses.THRESHOLD else None)


def test_license_rows(spark):
    docs = spark.createDataFrame(
        [(1, "prose of some kind\nRELEASED under the  MIT license!\nmore"), (2, "Licensed under\nCC BY\n4.0."), (3, None), (4, "")],
        "doc_id long, text string",
    )
    rows = {r.doc_id: r[1:] for r in licenses.scan_licenses(docs.selectExpr("*", "1 as license")).collect()}
    assert rows[1] == ("MIT", 1.0, 1, "MIT:2") and rows[2] == ("CC-BY-4.0", 1.0, 1, "CC-BY-4.0:0")
    assert rows[3] == rows[4] == (None, None, 0, "")


def test_license_notices_among_other_words():
    find = licenses.Templates().find
    assert find("Copyright 2020 Jane Doe. Released under the MIT License.") == [("MIT", 1, 1.0)]
    wrapped = "Some tool.\nThis software is distributed\nunder the terms of the\nMIT license. It has no\nwarranty at all, and more words follow here."
    assert find(wrapped) == [("MIT", 2, 1.0)]
    both = "Text: licensed under CC BY 4.0. Code: released under the MIT License. Enjoy."
    assert [x[0] for x in find(both)] == ["CC-BY-4.0", "MIT"]
    assert find("The licence of the work is under the table, and the version of it is not known.") == []


HEADERS = {
    "GPL-2.0-or-later": """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.""",
    "LGPL-2.1-or-later": """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.""",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.",
    "BSD-3-Clause": "// SPDX-License-Identifier: BSD-3-Clause",
}


def test_whole_licenses_and_headers_inside_documents():
    templates = licenses.Templates()
    for name, text in [*licenses.TEXTS.items(), *HEADERS.items()]:
        found = templates.find(f"A tool for tables.\nCopyright (c) 2020 Jane Doe\n\n{text}\n\nimport os\nprint(os.name)")
        assert [x[0] for x in found] == [name] and 4 <= found[0][1] <= 6


URLS = {
    "http://A.com/x": ("a.com", "/x", "com/", "allow"),
    "http://m.example.com/en/1?q=/": ("m.example.com", "/en/1", "example.com/en/", "block"),
    "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "http://myexample.com/en/1": ("myexample.com", "/en/1", "com/", "allow"),
    "x://b.net/es/#a": ("b.net", "/es/", "net/es/", "block"),
    "http://É.org": ("É.org", "", None, "allow"),
    "no scheme": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_listed_rules(spark):
    pages = spark.createDataFrame(list(enumerate(URLS)), "page_id long, url string").withColumn("tokens", urls.F.lit(1))
    rows = sorted(urls.judge_urls(pages, min_support=0.9).collect())
    assert [tuple(r)[1:5] for r in rows] == list(URLS.values())
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_mined_rules_judge_the_rest(spark):
    listed = [f"http://{host}.net/{path}/{i}" for i in range(40) for host, path in (("casino", "es"), ("news", "de"))]
    pages = spark.createDataFrame(list(enumerate([*listed, "http://casino.org/de/1", "http://news.org/de/1"])), "page_id long, url string")
    rules = (("block", "net", "/es/"), ("allow", "net", "/de/"))
    rows = {r.page_id: r for r in urls.judge_urls(pages, rules).collect()}
    assert rows[80].verdict == "block" and rows[80].mined_tokens == "host:casino" and rows[80].rule is None
    assert rows[81].verdict == "allow" and rows[81].mined_tokens is None


def test_usual_tokens_of_blocked_urls_do_not_block_the_rest(spark):
    blocked = [f"http://casino.example.net/en/{i}" for i in range(40)]
    clean = [f"http://{host}/{i}" for i in range(40) for host in ("news.example.org/en", "museum.example.net/de")]
    pages = spark.createDataFrame(list(enumerate([*blocked, *clean, "http://casino.example.org/en/1"])), "page_id long, url string")
    rows = {r.page_id: r for r in urls.judge_urls(pages, (("block", "casino.example.net", "/"),)).collect()}
    assert all(rows[i].verdict == "block" for i in range(40))
    assert all(rows[i].verdict == "allow" and rows[i].mined_tokens is None for i in range(40, 120))
    assert rows[120].verdict == "block" and rows[120].mined_tokens == "host:casino"
