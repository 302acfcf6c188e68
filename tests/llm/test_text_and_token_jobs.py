"""Fill-in-the-middle texts, lexicon encoding and tokenizer alignment against plain versions. All texts are made up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import middle_fill, token_alignment, word_lexicon
from tessera.llm.tokens import WordEncoder, default_tokenizer

DOCS = "doc_id long, text string, marked string, ids string, row string, frames int"
# Pieces that put both tokenizers' rules about spaces, short forms, scripts and special tokens to the test.
PIECES = ["a", "The", " the", " ", "  ", "\n", "\t", "'s", "'LL", "''", "12", "½", "é", "ß", "Σ", "İ", "é", "漢字", "😀", ".", "_", "-", "▁", "<s>", "<0x41>", "<|endoftext|>", "<P>", "\u0085", " "]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    mixed = ["".join(rng.choices(PIECES, k=rng.randrange(12))) for _ in range(250)]
    long = "".join(rng.choices(["Word", " ", "x", "é", "\n", "7"], k=60_000))
    texts = [None, "", " ", "one two", "one two", long, "x" * 150_000, *mixed]
    return [(i, t, "kept", "own", "mine", 1) for i, t in enumerate(texts)] + [(3, "one two", None, None, None, None), (None, "without an id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def in_order(found):
    return sorted((tuple(r) for r in found), key=repr)


def test_middles_are_cut_and_restored(spark, docs, rows, empty):
    want = []
    for doc, text, *_ in rows:
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digits = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digits[i : i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
            want.append((doc, len(units), "plain", None, None, text))
        elif h4 % 100 < 20:
            want.append((doc, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"))
        else:
            want.append((doc, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"))
    framed = middle_fill.to_frames(docs, frame_bytes=5_000)
    assert max(len(r["frames"]) for r in framed.collect()) > 10
    filled = middle_fill.fill_in_middle(framed)
    assert in_order(filled.drop("output_sha256").collect()) == in_order(want)
    assert all(r["output_sha256"] == hashlib.sha256(r["output"].encode()).hexdigest() for r in filled.collect())
    restored = filled.select("doc_id", middle_fill.original_text(filled["output"], filled["form"]))
    assert in_order(restored.collect()) == in_order((doc, text or "") for doc, text, *_ in rows)
    assert middle_fill.fill_in_middle(middle_fill.to_frames(empty)).count() == 0


@pytest.mark.parametrize("least_share", [1e-6, 0.01, 1.0])
def test_ids_equal_those_of_the_library_whatever_the_lexicon_holds(docs, rows, empty, least_share):
    library = Tokenizer.from_file(word_lexicon.default_word_tokenizer())
    want = []
    for doc, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc, ids, library.decode(ids, skip_special_tokens=False)))
    assert in_order(word_lexicon.decode_ids(word_lexicon.encode_texts(docs, least_share=least_share)).collect()) == in_order(want)
    assert word_lexicon.encode_texts(empty, least_share=least_share).count() == 0


@pytest.mark.parametrize("remembered", [700_000, 20])
def test_ids_put_together_from_parts_equal_the_library(rows, remembered):
    library, texts = Tokenizer.from_file(default_tokenizer()), [text for _, text, *_ in rows]
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), remembered)
    for start in range(0, len(texts), 50):
        some = texts[start : start + 50]
        ids, offsets = encoder.encode(pa.array(some, pa.string()))
        found = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
        assert found == [library.encode(text or "", add_special_tokens=False).ids for text in some]


def test_a_word_is_learned_once_whatever_stands_behind_it():
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    encoder.encode(pa.array([f"so a word{sign} word" for sign in ".,!;7"]))
    assert sum("word" in part for part in encoder.number) == 1


def test_ids_are_decoded_in_portions():
    rows = [[1, 2], [], [3, 4, 5, 6], [7], []]
    batch = pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32()))], names=["ids"])
    parts = [part.column("ids").to_pylist() for part in word_lexicon.id_portions(batch.slice(1), most=3)]
    assert sum(parts, []) == rows[1:]
    assert all(len(part) == 1 or sum(map(len, part)) <= 3 for part in parts)


def test_the_automaton_shares_endings_and_numbers_words():
    words = sorted({tuple(random.Random(i).choices(range(1, 5), k=i % 7 + 1)) for i in range(500)})
    root, base, final, following, owner, output = word_lexicon.build_automaton(words)
    assert len(base) < len({w[:i] for w in words for i in range(len(w) + 1)}) / 2
    for number, word in enumerate(words):
        state, total = root[0], 0
        for symbol in word:
            slot = base[state] + symbol
            assert owner[slot] == state
            state, total = following[slot], total + output[slot]
        assert final[state] and total == number


def aligned_plainly(rows):
    """Every pair of tokens of each text compared by their bytes."""
    a_side, b_side = Tokenizer.from_file(default_tokenizer()), SentencePieceProcessor(model_file=token_alignment.default_piece_model())
    a_side.encode_special_tokens = True
    letters = token_alignment._byte_of_letter()
    texts, counts = [], Counter()
    for doc, text, *_ in rows:
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        parts = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        pieces = [bytes([int(b_side.id_to_piece(i)[3:-1], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(parts) == b"".join(pieces) == (" " + text).encode():
            texts.append((doc, [], [], [], []))
            continue
        ends = [[sum(map(len, side[: i + 1])) for i in range(len(side))] for side in (parts, pieces)]
        common = [0, *sorted(set(ends[0]) & set(ends[1]))]
        groups = ["|".join(",".join(str(i) for i, e in zip(ids, side) if x < e <= y) for ids, side in zip((a, b), ends)) for x, y in zip(common, common[1:])]
        links = [(i, j) for i, x, p in zip(a, ends[0], parts) for j, y, q in zip(b, ends[1], pieces) if min(x, y) > max(x - len(p), y - len(q))]
        counts.update(set(links))
        texts.append((doc, a, b, groups, links))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    for doc, a, b, groups, links in texts:
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[link] == highest[link[0]] for link in links)
        yield doc, len(a), len(b), len(groups), len(links), best, sum(counts[link] for link in links), digest


@pytest.mark.parametrize("common_pairs", [500_000, 20, 0])
def test_alignment_equals_a_comparison_of_all_tokens(spark, rows, empty, common_pairs):
    short = [r for r in rows if len(r[1] or "") < 1_000]
    docs = spark.createDataFrame(short, DOCS).repartition(3)
    assert in_order(token_alignment.align_tokenizers(docs, common_pairs=common_pairs).collect()) == in_order(aligned_plainly(short))
    assert token_alignment.align_tokenizers(empty, common_pairs=common_pairs).count() == 0


def test_forgetting_words_changes_nothing(rows):
    import pyarrow as pa

    with open(default_tokenizer(), encoding="utf-8") as definition, open(token_alignment.default_piece_model(), "rb") as model:
        both = token_alignment.TwoTokenizers(definition.read(), model.read())
    texts = [r[1] for r in rows if len(r[1] or "") < 1_000]
    large, small = (token_alignment.WordMemory(both, most_chars=n) for n in (10**6, 5))
    for i in range(0, len(texts), 40):
        some = pa.array(texts[i : i + 40], pa.string())
        one, other = (token_alignment.Alignment(some, memory) for memory in (large, small))
        assert one.digests() == other.digests() and one.per_text(one.links).tolist() == other.per_text(other.links).tolist()
