"""Page texts, token alignment and vector codes against brute force, on small rows made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from dimsmith.llm import page_text, queries, token_alignment, vector_codes
from tests.conftest import data_dir


def test_template_is_what_varied_pages_share(spark):
    frame = ("<html><head><title>x</title></head><body><div class='top'><a href='/{0}'>Home {0}</a></div>"
             "<article><h1>Title {0}</h1><div>Read more on our site</div><p>Shared quotation of every article.</p>"
             "<p>Own text {0} &amp; more<br>of it&nbsp;here.</article><div class='low'>Page {0}</div></body></html>")
    pages = [(i, f"https://Site.example/{i}", frame.format(i), "clash") for i in range(8)]
    copies = [(100 + i, "http://copies.example", frame.format(1), "clash") for i in range(8)]
    odd = [(200, "http://site.example/x", None, None), (201, None, "", None), (202, None, "<p>a < b", None), (202, None, "<p>a < b", None)]
    table = spark.createDataFrame(pages + copies + odd, "page_id BIGINT, url STRING, html STRING, text STRING").repartition(3)
    found = defaultdict(list)
    for r in page_text.main_texts(table).collect():
        assert r["n_chars"] == len(r["text"])
        found[r["page_id"]].append(r["text"])
    for i in range(8):
        assert found[i] == [f"Title {i} Shared quotation of every article. Own text {i} & more of it here."]
        # One article in many copies shows no template, so nothing of it is lost.
        assert "Read more on our site Shared quotation" in found[100 + i][0]
    assert (found[200], found[201], found[202]) == ([""], [""], ["a < b"] * 2)
    assert page_text.main_texts(table.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<body><nav>Menu</nav><header>Site</header><main><header><h2>A</h2></header>b<b>c</b><ul><li>x<li>y</ul></main>", "A bc x y"),
    ("<article>t<div class='comment-list'>no</div><script>if (a < b) '</p>'</script><form>f</form>z</article><footer>f", "t z"),
    ("<div class='has-sidebar'>text</div><div class=\"sidebar\">s</div><!-- c --><p hidden>h</p>", "text"),
    ("<p>one<p>two</b></i> three</p></div>&lt;four&gt; <unclosed", "one two three <four>"),
    ("<article><p>" + "long " * 50_000 + "</article>", ("long " * 50_000).strip()),
    ("<div>" * 3000 + "deep", "deep"),
])
def test_text_of_marked_and_damaged_pages(page, text):
    assert page_text.main_text(page) == text


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def aligned_by_hand(texts, byte_tokenizer, piece_model):
    """All results from whole texts and all pairs of tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    a, b = Tokenizer.from_str(byte_tokenizer), SentencePieceProcessor(model_proto=piece_model)
    a.encode_special_tokens = True
    alphabet = token_alignment._byte_level_alphabet()
    assert isinstance(a.decoder, decoders.ByteLevel) and len(alphabet) == 256
    rows, links = [], []
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        parts_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        parts_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == b" " + text.encode():
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        spans = []
        for parts in (parts_a, parts_b):
            at = [0]
            for p in parts:
                at.append(at[-1] + len(p))
            spans.append(list(zip(at, at[1:])))
        own = [(x, y) for x, (s, e) in zip(ids_a, spans[0]) for y, (t, f) in zip(ids_b, spans[1]) if s < f and t < e]
        groups, i, j = [], 0, 0
        for cut in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            k, m = (next((n + 1 for n, (_, e) in enumerate(s) if e == cut)) for s in spans)
            groups.append(",".join(map(str, ids_a[i:k])) + "|" + ",".join(map(str, ids_b[j:m])))
            i, j = k, m
        rows.append((len(ids_a), len(ids_b), len(groups), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    docs = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    return [(*r[:4], sum(docs[p] == most[p[0]] for p in own), sum(docs[p] for p in own), r[4]) for r, own in zip(rows, links)]


FIELDS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def test_alignment_matches_all_pairs(spark, tokenizers, monkeypatch):
    rng = random.Random(3)
    words = ["the", "Haus", "it's", "don't,", "naïve", "日本語", "🙂", "12345", "<|endoftext|>", "<s>", "end.\nNew", "a b", "foo\r\n", "x▁y", "​", "é"]
    texts = [" ".join(rng.choice(words[:11]) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " ", "  two  spaces ", "tab\t and\n \n lines", "word" * 4000, "same same same", "same same same", *words]
    table = spark.createDataFrame([(i % 57, t, "clash") for i, t in enumerate(texts)], "doc_id BIGINT, text STRING, n_a STRING").repartition(3)
    found = sorted((r["doc_id"], *(r[f] for f in FIELDS)) for r in token_alignment.align_tokens(table, *tokenizers).collect())
    assert found == sorted((i % 57, *r) for i, r in enumerate(aligned_by_hand(texts, *tokenizers)))
    assert token_alignment.align_tokens(table.limit(0), *tokenizers).count() == 0


def test_alignment_of_a_whole_table(spark, tokenizers):
    rows = sorted((r["doc_id"], r["text"]) for r in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").collect()
                  if len(r["text"] or "") < 3000)
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").repartition(5)
    found = {r["doc_id"]: tuple(r[f] for f in FIELDS) for r in token_alignment.align_tokens(table, *tokenizers).collect()}
    assert found == dict(zip([i for i, _ in rows], aligned_by_hand([t for _, t in rows], *tokenizers)))


def test_bitmaps_hold_every_link():
    rng = np.random.RandomState(2)
    pair = rng.randint(0, 3, 60_000).astype(np.uint64) << np.uint64(14)
    doc = np.where(pair > 0, rng.randint(0, 9000, 60_000), rng.randint(0, 40, 60_000)).astype(np.uint64)
    table = token_alignment.bitmaps(pair | doc)
    links = Counter()
    for r in table.to_pylist():
        for d in token_alignment.marked_documents(np.array([r["n"]]), [r["docs"]]):
            links[r["b"], int(d)] += 1 if r["plane"] == 0 else 1 << (r["plane"] - 1)
    assert links == Counter(zip((pair >> np.uint64(14)).tolist(), doc.tolist()))


def codes_by_hand(rows, parts, size, rounds):
    """Vector codes with Python's own numbers and a search through all entries."""
    import math

    kept = sorted((k, [math.floor(256 * x) for x in v], g) for k, v, g in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:size]] for p in range(parts)]
    near = lambda book, x: min((sum((a - b) ** 2 for a, b in zip(e, x)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for _, v, _ in kept:
                members[near(book, cut(v)[p])[1]].append(cut(v)[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e for i, e in enumerate(book)]
    found = [(k, [near(b, x) for b, x in zip(books, cut(v))], g) for k, v, g in kept]
    errors = Counter()
    for _, n, g in found:
        errors[g] += sum(d for d, _ in n)
    return books, sorted((k, "".join(f"{i:02x}" for _, i in n), sum(d for d, _ in n), errors[g]) for k, n, g in found)


def test_vector_codes_match_full_search(spark):
    rng = random.Random(4)
    # Coarse values, so that many distances are equal.
    rows = [(i, [rng.choice([-1.5, -0.25, 0.0, 0.5, 1.0]) + rng.choice([0, 0.1]) for _ in range(32)], rng.choice([1, 2, None])) for i in range(400)]
    rows += [(500, None, 1), (501, [], 1), (502, [None] * 32, 1), (503, [float("nan")] * 32, 2), (504, [float("-inf")] + [0.0] * 31, 2), rows[7]]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT, code STRING").repartition(3)
    coded, books = vector_codes.compress(table)
    want_books, want = codes_by_hand(rows, 16, 64, 2)
    assert [b.entries.tolist() for b in books] == want_books
    assert sorted(tuple(r) for r in coded.collect()) == want
    assert vector_codes.compress(table.limit(0))[0].count() == 0


def test_registered_vector_query(spark):
    folder = data_dir("odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    books, want = codes_by_hand(rows, 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    assert sorted(tuple(r) for r in queries.compressed_vectors(spark, folder).collect()) == [(*w, digest) for w in want]
