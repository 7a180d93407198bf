"""Phrase mining against plain counting, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shipwise.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def counted(rows, min_count, top):
    """The report from a table of all phrases of up to four words."""
    tables = defaultdict(Counter)
    for text, lang in rows:
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                tables[lang or "und"].update(zip(*(words[i:] for i in range(size))))
    out = []
    for lang, table in tables.items():
        frequent = {p: a for p, a in table.items() if len(p) > 1 and a >= min_count}
        widest = Counter()
        for longer, a in frequent.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    widest[longer[i : i + size]] = max(a, widest[longer[i : i + size]])
        ranked = []
        for p, a in frequent.items():
            if 100 * widest[p] < 80 * a:
                score, cut = min((2_000_000 * a // (table[p[:k]] + table[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), table[p[:cut]], table[p[cut:]]))
        n = sum(c for p, c in table.items() if len(p) == 1)
        out += [(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["New", "york", "city", "of", "a", "é", "É", "b b", "\x00", "z" * 300]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\r\n"]) for _ in range(n))
    texts = [(text(rng.randrange(60)), rng.choice(["en", "fr", None, "und"])) for _ in range(300)]
    return texts + [("", "en"), (None, "en"), (None, "xx"), (".,;", "yy"), ("of " * 3_000, "en"), (text(9_000), "fr")] + [("same old Story", "en")] * 40


@pytest.mark.parametrize("shard_words", [50, 1_000_000])
def test_report_equals_plain_counting(spark, rows, shard_words):
    docs = spark.createDataFrame([(i, text, lang, "p", "n") for i, (text, lang) in enumerate(rows)], SCHEMA)
    got = sorted(tuple(r) for r in phrases.collocations(docs, min_count=5, top=100, shard_words=shard_words).collect())
    assert got == counted(rows, 5, 100)
    assert {r[0] for r in got} == {"en", "fr", "und"}


def test_no_text_gives_no_row(spark):
    docs = spark.createDataFrame([(1, None, "en", "p", "n")], SCHEMA)
    assert phrases.collocations(docs).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0
