import os

from corpus import documents, rows_of

from promolens.llm import jobs, language, quality_model


def test_languages_of_unseen_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lang = {d["doc_id"]: d["lang"] for d in rows_of(spark, root, "documents")}
    got = jobs.languages(spark, root).collect()
    assert len(got) == len(lang) and all(0 <= r.score <= 1 for r in got)
    unseen = [r.lang_pred == lang[r.doc_id] for r in got if r.held_out and lang[r.doc_id] and r.lang_pred != "und"]
    assert sum(unseen) >= 0.9 * len(unseen)


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, ["the cat and the dog " * 30, None, "", "12 + 3", "x" * 100_000]).withColumnRenamed("note", "found")
    network = language.train(docs)
    got = sorted(language.identify(docs, network).collect())
    assert [r.lang_pred for r in got] == ["en", "und", "und", "und", "en"] and {r.found for r in got} == {"x"}
    assert language.train(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}
    assert language.identify(docs.limit(0), network).count() == 0


def test_scores_part_good_from_bad_documents_without_labels(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    quality = {r["doc_id"]: r["quality"] for r in rows_of(spark, root, "labels")}
    scores = {0: [], 1: []}
    for r in jobs.quality_scores(spark, root).collect():
        if quality.get(r.doc_id) is not None:
            scores[quality[r.doc_id]].append(r.score)
    above = sum(g > b for g in scores[1] for b in scores[0]) / (len(scores[0]) * len(scores[1]))
    assert above >= 0.8


def test_scores_of_odd_documents(spark):
    plain = " ".join(f"word{i}" for i in range(150))
    docs = documents(spark, [plain] * 20 + ["#$% |<> ### $$$ " * 40] * 10 + [None, "", " \n"]).withColumnRenamed("note", "n_words")
    got = {r.doc_id: r for r in quality_model.score_quality(docs).collect()}
    assert min(got[i].score for i in range(20)) > max(got[i].score for i in range(20, 30))
    assert [got[i].score for i in (30, 31, 32)] == [0, 0, 0] and got[0].n_words == "x"
    assert quality_model.score_quality(docs.limit(0)).count() == 0
