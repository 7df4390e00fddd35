import pytest

# Rows made up for the tests: null and empty texts, repeated rows, ties, a long text, and columns with clashing names.
SCHEMA = "doc_id long, text string, lang string, source string, size string, term string, shard int"


def make(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], "own size", "own term", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def odd_docs(spark):
    long = " ".join(f"word{i % 997} the" for i in range(30000))
    docs = make(spark, [None, "", " \t\n", "One.", long, "One.", "Éa ç\n\nb", "the same line\nof a text\nand one more\nthen another"])
    repeated = docs.where("doc_id IN (0, 3, 7)")
    nameless = docs.where("doc_id IN (3, 7)").selectExpr("CAST(NULL AS BIGINT) AS doc_id", *docs.columns[1:])
    return docs.unionByName(repeated).unionByName(nameless).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return make(spark, ["x"]).where("doc_id < 0")
