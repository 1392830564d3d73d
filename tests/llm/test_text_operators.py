"""The text operators against brute force, exact round trips and held-out labels.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from leakproof.llm import bpe, html_text, line_dedup, near_copies, packing, range_coder
from leakproof.llm import sharding, token_files, token_ids, topk, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")
WORDS = [f"{a}{b}" for a in ("ba", "ko", "ri", "su", "te") for b in ("lan", "mor", "nip", "x", "é")]
ODD = ["", " ", "\n", "one", "a\tb  c\n\n d", "İ Σς ½ 한국 👩‍👧", "<|endoftext|> x", "it's 2024", "x" * 3000]


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, shared lines and odd texts, with clashing columns."""
    shared = "This line is shared by many of the documents here."
    texts = list(ODD) + [None, None]
    for k in range(30):
        base = prose(k, 40 + 9 * k)
        texts += [" ".join(base), " ".join(base).upper()]
        for edits in range(1, 6):
            own = list(base)
            for e in range(edits):
                own[(7 * e + k) % len(own)] = f"new{e}"
            texts.append(" ".join(own) + ("\n " + shared if edits % 2 else ""))
    rows = [(k if k % 50 else 7, t, 0.5, 1) for k, t in enumerate(texts)] + [(None, "null id", 0.5, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, n_lines int")


def pairs(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def test_near_copies_equal_all_pairs(docs):
    rows = pairs(docs)
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and part[i] != part[j]:
                part = [part[j] if p == part[i] else p for p in part]
    least: dict = {}
    for p, (i, _) in zip(part, rows):
        if i is not None:
            least[p] = min(least.get(p, i), i)
    want = [(i, len(s), least.get(p, i) if s else i) for (i, _), s, p in zip(rows, sets, part)]
    got = [tuple(r) for r in near_copies.near_copy_components(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("slice_bytes", [64 << 20, 1])
def test_shared_lines_stay_in_one_document(docs, slice_bytes):
    out = line_dedup.drop_shared_lines(docs, slice_bytes=slice_bytes)
    assert set(out.columns) == {*docs.columns, "n_dropped"}
    holders = [r for r in out.collect() if "shared by many" in (r["text"] or "")]
    before = [i for i, t in pairs(docs) if "shared by many" in (t or "")]
    assert [r["doc_id"] for r in holders] == [max(before)]
    assert out.agg(F.sum("n_dropped")).first()[0] == len(before) - 1


def test_few_documents_are_sketched_together(spark):
    """A task holds the sketches of a bounded number of documents, however long its batches are."""
    docs = spark.range(2500, numPartitions=1).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", *(F.col("id") + k for k in range(9))).alias("text"))
    held = near_copies.sketch_documents(docs, 3).where("part = -1").select(F.length("a") / 8).collect()
    assert sum(r[0] for r in held) == 2500 and max(r[0] for r in held) <= near_copies.ROWS_AT_ONCE


def test_sketches_do_not_grow_with_the_number_of_parts():
    values = np.random.default_rng(1).integers(0, 2**63, (200, 20)).astype(np.uint64)
    found = dict(enumerate(values))
    size = lambda parts: sum(len(x) for row in near_copies.deal_segments(found, parts) for x in row[1:])
    # At most a key and a count with every value.
    assert size(5000) <= values.size * (5 + 4 + 8)


def test_minimal_perfect_hash_is_minimal_and_rejects_strangers():
    import pandas as pd
    rng = np.random.default_rng(0)
    high, low = rng.integers(-2**63, 2**63, (2, 5000))
    shard = line_dedup.build_shard(pd.DataFrame(
        {"shard": 0, "high": high, "low": low, "docs": 5, "keeper": np.arange(5000)}))
    index = line_dedup.LineIndex(shard.to_dict("records"), 1)
    at = index.find(high.view(np.uint64), low.view(np.uint64))
    assert sorted(at) == list(range(5000))
    assert (index.keepers[at] == np.arange(5000)).all()
    assert (index.find(low.view(np.uint64), high.view(np.uint64)) < 0).all()


def test_toxicity_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    lexicon = toxicity.learn_lexicon(docs, labels, F.col("_id") % 3 != 1)
    held = toxicity.score_toxicity(docs, lexicon).join(labels, "doc_id").where("doc_id % 3 = 1")
    assert held.where("toxic = 1 and predicted = 1").count() >= 0.7 * held.where("toxic = 1").count()
    assert held.where("toxic = 0 and predicted = 1").count() <= 0.02 * held.where("toxic = 0").count()


def test_toxicity_scores_follow_the_share_of_all_labelled_rows(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    lexicon = toxicity.learn_lexicon(docs, labels, per_class=labels.where("toxic = 1").count())
    scored = toxicity.score_toxicity(docs, lexicon).join(labels, "doc_id")
    mean, share = scored.agg(F.avg("score"), F.avg("toxic")).first()
    assert abs(mean - share) < 0.02


def test_folding_and_exceptions():
    lexicon = toxicity.Lexicon({" nasty ": 4.0}, {"not nasty"})
    score = lambda t: lexicon.strength(toxicity.fold(t, toxicity.Folding()), lexicon.automaton())
    assert score("so n4sty") == score("so NАSTY!") == score("so nas​ty") > 0
    assert score("not nasty") == score(None) == score("nastya") == 0


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(docs, name):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, name)
    texts = [t or "" for _, t in pairs(docs)]
    library = Tokenizer.from_file(path)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [x.tolist() for x in token_ids.ChunkEncoder(bpe.read_definition(path)).encode(texts)] == want
    if name.startswith("word"):
        own = bpe.Bpe(bpe.read_definition(path))
        assert [x.tolist() for x in own.encode_batch(texts)] == want
        assert [own.decode(np.array(x)) for x in want] == [
            library.decode(x, skip_special_tokens=False) for x in want]


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_runs_equal_the_library(name):
    encoder = token_ids.ChunkEncoder(bpe.read_definition(os.path.join(TOKENIZERS, name)))
    # Made-up runs of letters, digits, signs and white space.
    pick = random.Random(5)
    runs = ["".join(pick.choices("ab'sltdrevmAEiou .,!?\n019#\xe4\xd6\xdf\xe9", k=pick.randint(1, 40)))
            for _ in range(2_000)]
    runs = runs if encoder.spaced else ["".join(r.split()) or "x" for r in runs]
    assert encoder.plain
    expected = encoder.library.encode_batch_fast(runs, add_special_tokens=False)
    assert [np.frombuffer(b, "<u4").tolist() for b in encoder.plain.encode(runs)] == [
        e.ids for e in expected]


@pytest.mark.parametrize("n, high", [(1, 1), (2048, 9), (2049, 60_000), (9000, 300)])
def test_range_coder_round_trip(n, high):
    ids = np.random.default_rng(n).integers(0, high, n)
    frame = range_coder.encode(ids)
    assert (range_coder.decode(frame, n) == ids).all()
    sums = bytes([frame["sums"][0] ^ 1]) + frame["sums"][1:]
    with pytest.raises(ValueError, match="damaged"):
        range_coder.decode(frame | {"sums": sums}, n)


def test_a_carry_runs_through_full_words():
    full = 2**32 - 1
    words = np.array([[7, 7, 7], [full, 5, full], [full, full, 1]], np.uint32)
    range_coder.carry(words, np.array([3, 2, 3]), np.array([0, 1]))
    assert words.tolist() == [[8, 7, 7], [0, 6, full], [0, full, 1]]


@needs_tokenizers
def test_token_files_hold_documents_in_order(docs, tmp_path):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "tokens"), path, 1)
    got = token_files.read_token_files(docs.sparkSession, str(tmp_path / "tokens")).orderBy("start").collect()
    ids = [r["doc_id"] for r in got]
    assert ids[0] is None and ids[1:] == sorted(ids[1:]) and len(ids) == docs.count()
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1]]
    assert all(r["ids"][-4:] == b"\1\0\0\0" and len(r["ids"]) == 4 * r["n_tokens"] for r in got)


@needs_tokenizers
def test_packing_is_gapless_and_near_its_bound(docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    got = packing.pack_documents(docs, path, 2, 256).toPandas()
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
        assert own["length"].sum() <= 256
    bound = packing.least_sequences(got["length"].to_numpy(), 256)
    assert bound <= got["sequence_id"].nunique() <= 1.03 * bound + 1


def test_main_text_drops_boilerplate():
    page = ("<body><nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies.</div><article>"
            "<h1>Title</h1><p>Fish &amp; chips<br>are <b>go</b>od.<p>Yes.<div class=comments>First!</div>"
            "</article><script>var t='</p>'</script><footer>Imprint</footer>")
    assert html_text.main_text(page) == "Title Fish & chips are good. Yes."
    assert html_text.main_text(None) == html_text.main_text("<nav>a</nav") == ""


@pytest.mark.parametrize("silent", [
    "<script>for(i=0;i<n;i++)f(i)</script>",
    "<SCRIPT type=a>if(a<b&&'</p>')c()</Script >",
    "<script><!-- w('<script src=a></script>') //--></script>",
    "<script><!-- i<n </script>",
    "<style>a<b{}</style>",
    "<title>i<n</title>",
    "<svg><!-- </svg> --><style>a<b</style><path d=a /></svg>",
    "<template><p>No.</p><script>i<n;'</template>'</script></template>",
])
def test_text_after_silent_elements_stays(silent):
    page = f"<article><p>One is here.</p>{silent}<p>Two is here.</p></article>"
    assert html_text.main_text(page) == "One is here. Two is here."


@pytest.mark.parametrize("wrapper", [
    "<form id=page>", "<div class='content has-sidebar'>", "<div class='columns sidebar-right'>",
    "<div class=nav-above><form>", "<main><div class=sidebar-right>",
])
def test_articles_in_marked_wrappers_stay(wrapper):
    page = ("<nav>Home</nav><article><h1>Title</h1><p>It is so.</p><div class=comments><article>First!"
            "</article></div></article><div class=related><article>Other news.</article></div>")
    assert html_text.main_text(wrapper + page) == "Title It is so."


def test_page_wide_form_without_article():
    page = ("<form><div class=search>Search</div><div id=content><p>This text is long enough to be told "
            "from the labels of a form.</p></div></form>")
    assert html_text.main_text(page).startswith("This text is long enough")
    assert html_text.main_text("<div class=comments><main>It is so.</main></div>") == "It is so."


def test_shards_are_contiguous_and_even(docs):
    got = sharding.shard_by_bytes(docs, 4).toPandas()
    want = sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t in pairs(docs))
    assert sorted(zip(got["size"], got["text_crc32"])) == want
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() <= 2 * got["size"].max()
    for _, own in got.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(k, [float(x) for x in rng.normal(0, 0.3, 8)]) for k in range(400)]
    rows += [(500 + k, rows[k][1]) for k in range(40)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, []), (None, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    exact = {i: np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) for i, v in rows}
    want = set()
    for q in (i for i in exact if i % 20 == 0):
        best = sorted((-int(exact[i] @ exact[q]), i) for i in exact if i != q)[:5]
        want |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for sizes in ((1000, 1000), (70, 6)):
            got = topk.top_inner_products(table, F.col("vec_id") % 20 == 0, 5, 64, *sizes)
            assert {tuple(r) for r in got.collect()} == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
