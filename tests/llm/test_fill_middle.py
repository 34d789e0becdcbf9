"""Fill-in-the-middle cuts against plain Python, and exact round trips."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barsmith.llm import fill_middle

PATTERNS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+",
            "word": r"[^\n \t\r\v\f]*[\n \t\r\v\f]|[^\n \t\r\v\f]+"}
# Made-up texts.
TEXTS = [None, "", "\n", "\n\n\n", "one line", "two\nlines", "ends\n", "é\n漢字\n\U0001F600\r\nx. y!", "has <S> in it\nx",
         "<\n<P\n<\nS>\n", "a\x00b\n\x00", "line of text. more\n" * 4000, "x" * 70_000]


def units(text, unit="line"):
    return re.findall(PATTERNS[unit], text)


@pytest.mark.parametrize("unit", fill_middle.UNITS)
def test_cuts_equal_plain_python(unit):
    rng = np.random.default_rng(1)
    texts = TEXTS + ["".join(rng.choice(list("ab é\n.漢"), rng.integers(0, 200))) for _ in range(300)]
    draws = [rng.integers(0, 1 << 32, len(texts)) for _ in range(2)]
    # An array that is a slice of a longer one.
    n, first, second = fill_middle.cut_texts(pa.array(["unused", *texts])[1:], draws, unit)
    for i, text in enumerate(texts):
        parts = units(text or "", unit)
        at = sorted(len("".join(parts[:int(d[i]) % (len(parts) + 1)])) for d in draws)
        assert (n[i], first[i], second[i]) == (len(parts), *at)


def test_ranks_equal_counts():
    symbols = np.random.default_rng(2).integers(0, 8, 1000).astype(np.uint8)
    matrix, at = fill_middle.WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(8):
        assert matrix.rank(symbol, at).tolist() == [0, *np.cumsum(symbols == symbol)]


def expected(doc_id, text, rate):
    text, parts = text or "", units(text or "")
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draw[2] % 100 >= rate:
        return len(parts), "plain", None, None, text
    a, b = sorted(d % (len(parts) + 1) for d in draw[:2])
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if draw[3] % 100 < 50:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("rate", [100, 40])
def test_documents_equal_plain_python_and_come_back(spark, rate):
    rows = [(i + 100 * copy if i != 4 else None, t, "old") for copy in range(6) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame([*rows, rows[-1]], "doc_id bigint, text string, Form string")
    made = fill_middle.fill_in_middle(df, seed=7, rate=rate)
    assert made.columns == ["doc_id", "text", "n_units", "form", "prefix_chars", "middle_chars", "output"]
    got = made.withColumn("back", fill_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) + 1 and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert tuple(r)[2:7] == expected(r.doc_id, r.text, rate)
        assert r.back == (r.text or "")
    assert fill_middle.fill_in_middle(df.limit(0), seed=7).count() == 0
