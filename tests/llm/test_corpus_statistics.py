"""Collocations, source divergence and token counts against plain Python, with odd rows among the texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from dockline.llm import collocations, source_divergence, token_counts, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n string, size long, words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of few words: nulls, empty and long ones, repeated rows, clashing column names."""
    rng = random.Random(3)
    vocabulary = ["new", "York", "Été", "the", "of", "x1", "日本", "a-b", "it's", "zebra", "\x00odd", "nb\xa0sp"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "!?"]

    def text(words):
        return "".join(rng.choice(vocabulary[:3 + rng.randrange(10)]) + rng.choice(marks) for _ in range(words))

    rows = [(i, text(rng.randint(1, 60)), rng.choice(["en", "de", "", None]), rng.choice(["s1", "s2", "s3", None]), "n", 1, "w") for i in range(300)]
    rows += [(400, text(30_000), "en", "s1", None, None, None), (401, "", "en", "no text", None, None, None), (402, None, "fr", None, None, None, None),
             (403, "alone", "it", "s1", None, None, None), rows[5], rows[5], (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return re.sub("[A-Z]", lambda capital: capital[0].lower(), text or "")


def _phrases(texts, longest):
    """Words and phrase counts per language, stated over lists of words."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for length in range(1, longest + 1):
                found[lang].update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    return found, total


@pytest.mark.parametrize("longest,top", [(3, 2000), (4, 7)])
def test_collocations_match_counts_over_word_lists(docs, empty, longest, top):
    texts = [(r.lang, r.text) for r in docs.select("lang", "text").collect()]
    found, total = _phrases(texts, longest)
    want = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= 10}
        held = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= 50 * counts[p[i:j]]}
        scored = []
        for p, a in often.items():
            if p not in held:
                score, _, left, right = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, rank, text.decode(), -a, left, right, total[lang], -score)
                 for rank, (score, a, text, left, right) in enumerate(sorted(scored)[:top], 1)]
    got = collocations.collocations(docs, max_words=longest, top=top)
    assert len(want) > 10 and Counter(map(tuple, got.collect())) == Counter(want)
    assert collocations.collocations(empty).count() == 0


def test_phrases_across_chunk_borders_count_once(docs):
    occurrences = collocations.word_occurrences(docs).cache()
    found, _ = _phrases([(r.lang, r.text) for r in docs.select("lang", "text").collect()], 2)
    got = {(r.lang, r.phrase): r.n for r in collocations.phrase_counts(occurrences, 2, chunk_words=7).collect()}
    assert got == {(lang, " ".join(p)): n for lang, counts in found.items() for p, n in counts.items() if len(p) == 2}


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [("en", "a", 1, 4 * 10**12), ("en", "b", 1, 3 * 10**12 + 1), ("en", "a b", 2, 3 * 10**12)]
    [row] = collocations.score_phrases(spark.createDataFrame(rows, "lang string, phrase string, length int, n long")).collect()
    assert row.score == 10**6 * (3 * 10**12)**2 // (4 * 10**12 * (3 * 10**12 + 1)) == 749999


def _divergence(rows, min_documents, top):
    """Every pair of sources compared word by word."""
    counts, documents, want = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in documents[lang].items() if n >= min_documents]
        sources = {source: n for (other, source), n in counts.items() if other == lang}

        def shares(n):
            size = sum(n[term] for term in kept) + 2 * len(kept)
            return {term: 1 + 10**9 * (n[term] + 2) // size for term in kept}

        own, whole = {source: shares(n) for source, n in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t])**2 // (p[t] + q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-((p[t] - whole[t])**2 // (p[t] + whole[t])), t.encode()) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                want += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return Counter(want)


@pytest.mark.parametrize("block_counts", [1 << 21, 20])
def test_source_divergence_matches_word_by_word_comparison(docs, empty, block_counts):
    rows = [tuple(r) for r in docs.select("lang", "source", "text").collect()]
    got = source_divergence.source_divergence(docs, top_terms=3, block_counts=block_counts)
    want = _divergence(rows, 10, 3)
    assert Counter(map(tuple, got.collect())) == want and {"pair", "term"} == {key[2] for key in want}
    assert source_divergence.source_divergence(empty).count() == 0


def test_token_counts_match_the_tokenizer(docs, empty):
    spec = tokens.tokenizer_spec("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(spec)
    want = [(r.doc_id, len((r.text or "").encode()), n := len(tokenizer.encode(r.text or "", add_special_tokens=False).ids), n > 512) for r in docs.collect()]
    assert Counter(map(tuple, token_counts.count_tokens(docs, spec).collect())) == Counter(want)
    assert token_counts.count_tokens(empty, spec).count() == 0


def test_chunks_of_any_size_give_the_whole_texts_tokens():
    spec = tokens.tokenizer_spec("byte_bpe_50k.json")
    counter, tokenizer, rng = token_counts.TokenCounter(spec), Tokenizer.from_str(spec), random.Random(4)
    parts = ["a", "the", "ing", " ", " ", "  ", "\n", "\t", "é", "日", "1", "'ll", "<|endoftext|>", "\xa0", "!", "x" * 50]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 120))) for _ in range(300)] + ["y" * 3000, " " * 3000]
    want = [len(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts]
    for chunk, overlap in ((5, 2), (20, 5), (64, 64), (1000, 1)):
        assert list(counter.count(texts, chunk, overlap)) == want
