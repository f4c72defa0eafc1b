import re
from collections import defaultdict
from itertools import combinations

import pytest
from corpus import documents, rows_of

from promolens.llm.common import table
from promolens.llm.line_templates import without_recurring_lines


def test_lines_of_a_template_stay_only_in_the_first_document(spark):
    own = [f"{a} {b} {c} writes about {d} today" for a, b, c, d in [
        ("Anna", "from", "Rome", "boats"), ("my", "old", "neighbour", "bees"), ("nobody", "else", "here", "stone walls and gates"), ("this", "tired", "author", "rain"),
    ]]
    notice = [f"You are visitor number {n} of this site since {n + 9}" for n in (17, 230, 4, 99)]
    thanks = [f"many thanks go to our dear friend {who} for the help" for who in ("Ada", "Bo", "Cy", "Di")]
    docs = documents(spark, [f"{o}\n{n}\n\n{t}\nshort line" for o, n, t in zip(own, notice, thanks)] + [None, "", "x " * 50_000])
    docs = docs.withColumnsRenamed({"note": "gone", "source": "doc"})
    got = {r.doc_id: r for r in without_recurring_lines(docs).collect()}
    assert got[0].text == f"{own[0]}\n{notice[0]}\n\n{thanks[0]}\nshort line"
    for i in (1, 2, 3):
        assert got[i].text == f"{own[i]}\n" and got[i].n_chars == len(got[i].text)
        assert (got[i].gone, got[i].doc) == ("x", "a")
    assert (got[4].text, got[5].text, got[6].text) == (None, "", "x " * 50_000)
    assert without_recurring_lines(docs).columns == docs.columns
    assert without_recurring_lines(docs.limit(0)).count() == 0


def test_a_line_that_repeats_within_one_document_stays(spark):
    text = "the same words stand here twice\n" * 3
    docs = documents(spark, [text, "the other document has one line"])
    assert {r.doc_id: r.text for r in without_recurring_lines(docs).collect()}[0] == text
    copies = documents(spark, [text]).union(documents(spark, [text]))
    assert [r.text for r in without_recurring_lines(copies).collect()] == [text, text]


def test_short_lines_go_where_they_recur_word_for_word(spark):
    docs = documents(spark, ["All rights reserved.\nPage 1\nHome", "All  rights reserved.\nPage 2\n\nHouse", "Home\nPage 1\nAll rights kept."])
    got = {r.doc_id: r.text for r in without_recurring_lines(docs).collect()}
    assert got == {0: "All rights reserved.\nPage 1\nHome", 1: "Page 2\n\nHouse", 2: "All rights kept."}


def test_a_leaf_holds_several_templates(spark):
    # Made-up notices of twelve words; both kinds begin with the same three.
    one = [f"this page was written by our dear friend {who} in the spring" for who in ("Ada", "Bo", "Cy", "Di")]
    two = [f"this page was last seen {when} by readers from all other countries" for when in ("today", "monthly", "often", "never")]
    own = [f"{w} begins the text of a document that nobody else has {w}" for w in ("Red", "Green", "Blue", "Black")]
    docs = documents(spark, [f"{a}\n{b}\n{c}" for a, b, c in zip(own, one, two)])
    got = {r.doc_id: r.text for r in without_recurring_lines(docs.filter("doc_id > 0").union(docs.filter("doc_id = 0"))).collect()}
    assert got[0] == f"{own[0]}\n{one[0]}\n{two[0]}"
    assert sum(len(got[i].split("\n")) - 1 for i in (1, 2, 3)) == 0


def brute(texts, least_alike=0.8):
    """Texts without lines that an earlier document has, or one that is alike, or one alike to that, and so on."""
    places = defaultdict(list)
    for doc in sorted(texts):
        for at, line in enumerate((texts[doc] or "").split("\n")):
            words = re.sub("[\t\x0b\x0c\r ]+", " ", line).strip(" ").split(" ")
            if words != [""]:
                places[tuple(words if len(words) < 5 else ["<*>" if re.search("[0-9]", w) else w for w in words])].append((doc, at))
    root = {words: words for words in places}

    def find(words):
        while root[words] != words:
            words = root[words]
        return words

    leaves = defaultdict(list)
    for words in places:
        if len(words) >= 5:
            leaves[len(words), words[:3]].append(words)
    for leaf in leaves.values():
        for a, b in combinations(leaf, 2):
            if sum(x == y for x, y in zip(a, b)) >= least_alike * len(a) - 1e-9:
                root[find(a)] = find(b)
    groups = defaultdict(list)
    for words, where in places.items():
        groups[find(words)] += where
    gone = {(doc, at) for where in groups.values() for doc, at in where if doc > min(where)[0]}
    return {
        doc: None if text is None else "\n".join(line for at, line in enumerate(text.split("\n")) if (doc, at) not in gone)
        for doc, text in texts.items()
    }


@pytest.mark.parametrize("folder", ["small_root", "odd_root"])
def test_lines_of_all_documents(spark, folder, request):
    root = request.getfixturevalue(folder)
    texts = {r["doc_id"]: r["text"] for r in rows_of(spark, root, "documents")}
    got = {r.doc_id: r.text for r in without_recurring_lines(table(spark, root, "documents")).collect()}
    assert got == brute(texts)
