"""Small corpora for the tests, and the real tables' rows."""

from promolens.llm.common import table

DOC = "doc_id long, text string, lang string, source string, n_chars long, note string"


def documents(spark, texts, lang="en", source="a"):
    """Documents 0, 1, ... with the given texts and one column more than usual."""
    rows = [(i, t, lang, source, None if t is None else len(t), "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def rows_of(spark, root, name):
    return [r.asDict() for r in table(spark, root, name).collect()]
