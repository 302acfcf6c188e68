"""Removal of repeated lines against a plain version that compares texts. All sentences are made up."""

import random
import re
from collections import defaultdict

from tessera.llm.lines import remove_repeated_lines, without_repeated_lines

LONG = [f"sentence {i} tells of {'very ' * (i % 4 + 1)}plain things" for i in range(12)]
SHORT = ["yes", "no more", "7", "", "a b", "so it goes on"]


def windows(lines, least):
    """Every window of a text: its characters, first line and number of lines."""
    def text(first, end):
        return "".join(lines[first:end]).strip(" ")

    for i in range(max(len(lines) - 3, 0) + 1):
        end = next((e for e in range(min(i + 3, len(lines)), len(lines) + 1) if len(text(i, e)) >= least), None)
        if end is not None:
            yield text(i, end), i, end - i
    for i in range(3, len(lines)):
        if lines[i] and len(text(i - 2, i + 1)) < least:
            first = next((f for f in range(i, -1, -1) if len(text(f, i + 1)) >= least), None)
            if first is not None and len(text(first, i + 1)) - len(lines[i]) >= least:
                yield text(first, i + 1), first, i + 1 - first


def plainly(texts, least):
    places = defaultdict(list)
    for doc, text in enumerate(texts):
        for found, first, size in windows(re.split(r"(?<=[.,\n])", text.rstrip(" ")), least):
            places[found].append((doc, first, size))
    cut = defaultdict(set)
    for found in places.values():
        for doc, first, size in sorted(found)[1:]:
            cut[doc].update(range(first, first + size))
    return ["".join(x for i, x in enumerate(re.split(r"(?<=[.,\n])", text)) if i not in cut[doc]) for doc, text in enumerate(texts)]


def test_the_lines_removed_are_those_of_a_plain_comparison(spark):
    rng = random.Random(8)
    texts = []
    for _ in range(150):
        parts = rng.choices(LONG + SHORT * 2, k=rng.randrange(1, 25))
        texts.append("".join(rng.choice(["", " ", "  "]) + p + rng.choice([".", ",", "\n"]) for p in parts) + rng.choice(["", " ", "an end"]))
    texts += ["x,1,2," * 40, "", "the same short text"] + texts[:5]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(docs).collect()}
    want = plainly(texts, 60)
    assert sum(map(len, want)) < sum(map(len, texts)) and got == dict(enumerate(want))


def test_columns_of_any_name_stay(spark):
    names = ["cut_lines", "all_lines", "lines_left", "lines_removed", "own", "mark", "cleaned", "removed", "copy", "lines"]
    passage = " ".join(f"{s}." for s in LONG)
    rows = [(i, text, *names) for i, text in enumerate([passage, f"before. {passage}", passage, None, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    left = without_repeated_lines(docs)
    assert left.columns == docs.columns and {r["doc_id"]: r["text"] for r in left.collect()} == {0: passage, 1: "before.", 3: None, 4: ""}
    assert all(tuple(r)[2:] == tuple(names) for r in left.collect())
    counted = remove_repeated_lines(docs).collect()
    assert {r["doc_id"]: r["lines_removed"] for r in counted} == {0: 0, 1: 13, 2: 13, 3: 0, 4: 0}
