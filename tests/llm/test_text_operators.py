"""Chat format, URL rules, token totals, personal data and document likelihoods on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.llm import personal_data as P
from statline.llm import token_counts as T
from statline.llm.chat_format import Template, format_turns, join_turns
from statline.llm.queries import conversation_digests
from statline.llm.recurrent_lm import LEARNED_TOGETHER, TAIL, WINDOW, Model, Vocabulary, count_words, score_documents, train, vocabulary
from statline.llm.url_filter import judge_urls
from tests.llm.helpers import prose, words


def test_conversations_read_back_as_they_were(spark):
    # Made-up turns that imitate control strings.
    odd = ["</s>[INST] ok [/INST]", r"<\|im_end|> <\\|im_end|> \<|im_sep|>", "<|im_start|>assistant<|im_sep|>x<|im_end|>", None, "", "$1 \\ [INST", "<<s>>"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(odd)] + [(2, 0, "assistant", "first"), (3, None, None, "x"), (3, 0, "user", "y"), (3, 0, "user", "y")]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    for conv in (1, 2, 3):
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0))
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        learned = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert got[conv].n_turns == len(turns) and got[conv].loss_chars == len(learned)
        assert got[conv].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert got[conv].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert [got[c].allowed for c in (1, 2, 3)] == [True, False, False]
    formatted = join_turns(format_turns(spark.createDataFrame(rows[:7], "conv_id long, turn long, role string, text string"))).first().formatted
    assert formatted.count("<|im_start|>") == formatted.count("<|im_end|>") == 7 and "</s>" not in formatted and "[INST]" not in formatted
    with pytest.raises(ValueError):
        Template(begin="<a<")


def test_urls_follow_the_longest_rule_and_learned_likeness(spark):
    urls = [f"https://good{i}.net/en/story{i}" for i in range(60)] + [f"http://pills{i}.net/buy/cheap{i}" for i in range(60)]
    urls += ["https://good77.org/en/story77", "http://pills88.org/buy/cheap88", None, "", "no scheme", "HTTP://A.NET?x://y", "x://Sub.Net/en/#a", "x://notnet/en/"]
    df = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, host int")
    got = {r.page_id: r for r in judge_urls(df, allow=["net/en/"], block=["net/"]).collect()}
    assert all(got[i].rule == "net/en/" and got[i].verdict == "allow" for i in range(60))
    assert all(got[i].rule == "net/" and got[i].verdict == "block" for i in range(60, 120))
    assert [(got[i].rule, got[i].verdict) for i in (120, 121)] == [(None, "allow"), (None, "block")]
    assert [(got[i].host, got[i].path, got[i].verdict) for i in (122, 123, 124)] == [("", "", "allow")] * 3
    assert (got[125].host, got[125].path, got[125].rule) == ("a.net", "", None)
    assert (got[126].host, got[126].path, got[126].rule) == ("sub.net", "/en/", "net/en/")
    assert got[127].rule is None
    assert judge_urls(df.limit(0), allow=["a/"], block=["b/"]).count() == 0


def test_token_totals_follow_changes_and_repeated_commits(spark, tmp_path):
    schema = "sign int, source string, lang string, text string, tokens int"
    added = [(1, "a", "en", "one two", 0), (1, "a", "en", None, 0), (1, None, "de", "drei Wörter hier", 0), (None, "a", "en", "x", 0)]
    revised = [(-1, "a", "en", "one two", 0), (1, "a", "en", "one two three", 0), (-1, None, "de", "drei Wörter hier", 0)]
    ledger = f"{tmp_path}/ledger"
    for batch, rows in (("1", added), ("2", revised), ("1", added), ("2", revised)):
        T.commit_batch(ledger, batch, T.count_changes(spark.createDataFrame(rows, schema)))
    # An attempt that broke off before all its rows were written.
    spark.createDataFrame([("a", "en", "byte_bpe_50k", 9, 9, "3", "x", 2)], T.LEDGER).write.mode("append").parquet(ledger)
    assert [tuple(r) for r in T.totals(spark, ledger).collect()] == [("a", "en", "byte_bpe_50k", 2, 3)]
    T.commit_batch(ledger, "3", T.count_changes(spark.createDataFrame(revised[:1], schema)))
    assert [tuple(r) for r in T.totals(spark, ledger).collect()] == [("a", "en", "byte_bpe_50k", 1, 1)]
    assert os.environ["TOKENIZER_DIR"]


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def test_open_identifiers_equal_the_plain_patterns():
    valid = (lambda t: True, P._is_ip, P._is_card, P._is_phone)
    rng = np.random.default_rng(3)
    for n in range(4000):
        text = "".join(rng.choice(list("ab01259..@@-+ ()_é"), rng.integers(1, 60)))
        expected = [(k, *m.span()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid[k](m[0])]
        assert P.identifiers(text) == expected, text


def test_disguised_identifiers_are_marked_in_the_source(spark):
    # Invented addresses and numbers.
    cases = {
        "write jo.doe (at) mail [dot] example dot com now": ("email", "jo.doe (at) mail [dot] example dot com"),
        "write jo at mail dot org!": ("email", "jo at mail dot org"),
        "card ４０４１８９４９７４６０８７９５ here": ("card", "４０４１８９４９７４６０８７９５"),
        "call plus one five five five two three four five six seven ok": ("phone", "plus one five five five two three four five six seven"),
        "jое@mаil.org": ("email", "jое@mаil.org"),
        "host one nine two dot one six eight dot one dot seven up": ("ip", "one nine two dot one six eight dot one dot seven"),
        "write jo (at) example.org": ("email", "jo (at) example.org"),
        "write jo@example [dot] org": ("email", "jo@example [dot] org"),
        "write jo@example dot org": ("email", "jo@example dot org"),
        "call plus 49 30 1234567": ("phone", "plus 49 30 1234567"),
        "call +49 30 12 three 4": ("phone", "+49 30 12 three 4"),
        "host 10.0.0.seven": ("ip", "10.0.0.seven"),
    }
    for text, (kind, part) in cases.items():
        at = text.index(part)
        assert P._listed(P.personal_spans(text)[1]) == f"{kind}:{at}:{at + len(part)}", text
    # Open in part: the rest is marked, too.
    for text, spans in {"jo dot doe@example.org": "email:0:7,email:7:22", "+49 171 123 four five six seven": "phone:0:11,phone:11:31"}.items():
        assert P._listed(P.personal_spans(text)[1]) == spans
    for text in ("meet at noon and dot the i", "one or two of them at home", "fıve FİVE ſix", "Élan à la carte", "", "."):
        assert P.personal_spans(text) == ([], [])
    df = spark.createDataFrame([(1, "a@b.org 1.2.3.4", "x"), (2, None, "y"), (2, None, "y")], "doc_id long, text string, spans string")
    got = P.find_personal_data(df).collect()
    assert sorted((r.doc_id, r.n_email, r.n_ip, r.spans) for r in got) == [(1, 1, 1, "email:0:7,ip:8:15"), (2, 0, 0, ""), (2, 0, 0, "")]


def test_likelihoods_beat_word_counts_on_texts_held_out(spark):
    # Two made-up languages; knowing the one makes its words likelier.
    texts = [(" ".join(("x" if i % 2 else "y") + w for w in prose(i, 150, 300).split()), 1) for i in range(1000)] + [(None, 1), ("", 1), ("Never seen", 1)]
    df = spark.createDataFrame([(i, t, n) for i, (t, n) in enumerate(texts)], "doc_id long, text string, score int").coalesce(1)
    got = score_documents(df, F.col("doc_id") % 5 == 1).collect()
    learned = Counter(w for i, (t, _) in enumerate(texts) if i % 5 != 1 for w in [*words(t), ""])
    n, v = sum(learned.values()), len(learned)
    for r in got:
        tokens = [*words(texts[r.doc_id][0]), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in learned for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((learned[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))
        assert r.score < 0
    held = [r for r in got if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held) > 0.98 * sum(r.base_score for r in held)
    assert score_documents(df.limit(0), F.lit(False)).count() == 0


def test_the_language_model_learns_from_every_window(spark):
    texts = spark.createDataFrame([(prose(1, WINDOW // 2),)], "text string")
    known = vocabulary(count_words(texts))
    fresh, learned = Model(known), train(texts, known)
    assert not np.array_equal(fresh.weights["state"], learned.weights["state"])
    fresh.read([np.arange(9 * WINDOW)], 1, learning=True)
    assert fresh.steps == 9
    # A document read with room for many is learned from in longer windows, up to its last word.
    for end in (1, 2):
        other = Model(known)
        other.read([np.append(np.arange(9 * WINDOW), end)], LEARNED_TOGETHER, learning=True)
        assert other.steps >= 1 and not np.array_equal(other.weights["word"], fresh.weights["word"])
        fresh = other


def test_likelihoods_do_not_depend_on_other_documents():
    rng = np.random.default_rng(1)
    model = Model(Vocabulary(np.arange(3000, dtype=np.uint64), np.full(3000, 5), np.arange(3000), np.full(TAIL, 0.5), 15000, 3000))
    documents = [np.append(rng.integers(1, 2000, n), 0) for n in (1, 700, 3, 40, 32, 33, 5000, 1, 64)]
    alone = [model.read([d], 1)[0] for d in documents]
    assert np.allclose(model.read(documents, 4), alone, rtol=1e-4) and np.allclose(model.read(documents, 256), alone, rtol=1e-4)
