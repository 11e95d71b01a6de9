import os
import tracemalloc

import numpy as np
import pytest

from vitrine.llm import jobs, language_id


def all_segmentations(word, chances):
    """The probability of a word by listing every way to cut it."""
    if not word:
        return 1.0
    total = 0.0
    for k in range(1, min(len(word), language_id.LONGEST_PIECE) + 1):
        chance = chances.get(word[:k], language_id.LEAST if k == 1 else 0.0)
        total += chance * all_segmentations(word[k:], chances) if chance else 0.0
    return total


def test_forward_pass_equals_listing_all_segmentations():
    pieces = [" a", "a", "b", "ab", " ab", "ba", "abba", "é"]
    keys = language_id._piece_keys(pieces)
    rng = np.random.default_rng(1)
    chances = np.append(rng.random((len(pieces), 2)), [[0, 0], [language_id.LEAST] * 2], axis=0)
    order = {language_id._piece_keys([p])[0]: p for p in pieces}
    lattice = language_id._Lattice(["abba", "a", "xab", "ééb", "abababab", "ba"], keys)
    got = lattice.forward(chances)[lattice.starts + lattice.lengths - 1]
    for column in (0, 1):
        by_piece = {order[key]: chances[i, column] for i, key in enumerate(keys)}
        assert np.allclose(got[:, column], [all_segmentations(word, by_piece) for word in lattice.words])


def test_small_sample_and_odd_texts(corpus_spark):
    labelled = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)]
    labelled = corpus_spark.createDataFrame(labelled, "text string, lang string")
    pieces = language_id.letter_pieces([b" the", b"the", b" der", b"un", b"d", b" c", b"at", b"!", b"\xff"])
    model = language_id.fit_languages(labelled, pieces)
    assert model.languages == ["de", "en"]
    texts = ["The cat", "UND der", None, "", "12 ½ !", "the " * 50_000, "w" * 100_000, "The cat"]
    rows = corpus_spark.createDataFrame([(t, 1) for t in texts], "text string, score int")
    found = [r.f for r in rows.select(language_id.identify_language(rows.text, model).alias("f")).collect()]
    assert [f.language for f in found[:6]] == ["en", "de", "und", "und", "und", "en"]
    assert found[0] == found[7] and all(0 <= f.score <= 1 for f in found)


def test_many_different_words_take_little_memory():
    keys = language_id._piece_keys([" a", "a", "b"])
    model = language_id.LanguageModel(["de", "en"], keys, np.full((len(keys) + 2, 2), 0.1))
    letters = "abcdefghijklmnopqrst"
    words = [letters[i % 20] + letters[i // 20 % 20] + letters[i // 400 % 20] + letters[i // 8000 % 20] + "a" * 12 for i in range(160_000)]
    tracemalloc.start()
    together = language_id._log_chances([" ".join(words)], model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
    alone = language_id._log_chances([" ".join(words[i : i + 1000]) for i in range(0, len(words), 1000)], model)
    assert np.allclose(together[0], alone.sum(axis=0))


def test_fitting_many_different_words_takes_little_memory(monkeypatch):
    keys = language_id._piece_keys([" a", "a", "b", "aa", "c"])
    letters = "abcdefghijklmnopqrst"
    words = [letters[i % 20] + letters[i // 20 % 20] + letters[i // 400 % 20] + letters[i // 8000 % 20] + "a" * 12 for i in range(160_000)]
    tracemalloc.start()
    language_id._fit([" ".join(words)], keys, 1)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200 << 20
    together = language_id._fit([" ".join(words[:2000])], keys, 2)
    monkeypatch.setattr(language_id, "_WORDS_AT_ONCE", 100)
    assert np.allclose(language_id._fit([" ".join(words[:2000])], keys, 2), together)


def test_no_labelled_rows(corpus_spark):
    rows = corpus_spark.createDataFrame([], "text string, lang string")
    model = language_id.fit_languages(rows, [" a"])
    found = corpus_spark.createDataFrame([("text",)], "text string")
    assert found.select(language_id.identify_language(found.text, model).alias("f")).first().f.language == "und"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_accuracy(corpus_spark, folder):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    labels = {r.doc_id: r.lang for r in corpus_spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = jobs.document_languages(corpus_spark, folder).collect()
    assert len(rows) >= len(labels)
    held_out = [r.lang_pred == labels[r.doc_id] for r in rows if r.held_out and labels[r.doc_id] and r.lang_pred != "und"]
    assert len(held_out) > 100 and np.mean(held_out) > 0.97
