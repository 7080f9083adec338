"""Fill-in-the-middle examples against plain string code."""

import hashlib
import random
import re

import pytest

from layerflow.llm import infilling

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    n = len(units)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    if doc_id is None or not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return (doc_id, n, "plain", None, None, sha(text), sha(text), text)
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:low], units[low:high], units[high:]))
    form = "spm" if h4 % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return (doc_id, n, form, len(prefix), len(middle), sha(output), sha(text), output)


@pytest.mark.parametrize("frame_bytes", [1, 3, 8, 1 << 16])
def test_examples_equal_plain_string_code(spark, frame_bytes):
    pick = random.Random(11)
    texts = [None, "", " ", "\n\n", "word", " word ", "<P>", "a <M> b", "<P <S M>", "é", "日本 語 x", "x" * 50 + "  " + "é" * 50]
    texts += ["".join(pick.choices("ab é日\t\n ", k=pick.randint(1, 60))) for _ in range(250)]
    rows = [(i, text, 7) for i, text in enumerate(texts)] + [(5, "word", 7), (None, "no id here", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    packed = infilling.pack_texts(docs, frame_bytes)
    found = [tuple(r) for r in infilling.fill_in_middle(packed, with_output=True).collect()]
    assert found == [expected(doc_id, text) for doc_id, text, _ in rows]
    assert {x[2] for x in found} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(infilling.pack_texts(docs.limit(0))).count() == 0


def test_a_long_text_and_its_restoration(spark):
    text = "many words of a long text, " * 40_000
    docs = spark.createDataFrame([(i, text) for i in range(6)], "doc_id long, text string")
    found = [tuple(r) for r in infilling.fill_in_middle(infilling.pack_texts(docs), with_output=True).collect()]
    assert found == [expected(i, text) for i in range(6)]
