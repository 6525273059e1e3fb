"""The same breach of a rule on different hosts; all documents are made up for the test."""

from biblink.llm.quality import judge_documents, measure_documents


def test_breach_is_judged_by_its_host(spark):
    """A clean host's breach is let pass; a bad host's is not, nor that of a host too small to be told from the corpus."""
    def sound(i: int) -> str:
        return " ".join(f"word{i}x{j}" for j in range(30))

    breach = sound(0) + " # # # #"
    docs = [(i, "clean", sound(i)) for i in range(200)] + [(1000 + i, "bad", sound(i) if i % 2 else "short") for i in range(200)]
    docs += [(3000, "tiny", sound(1)), (1, "clean", breach), (2, "bad", breach), (3, "tiny", breach), (4, "clean", "short")]
    rules = judge_documents(measure_documents(spark.createDataFrame(docs, "doc_id bigint, source string, text string")))
    kept = {(r.source, r.text == "short", "#" in r.text): r.rules.kept for r in rules.where("text like '%#%' or text = 'short'").collect()}
    assert kept == {("clean", False, True): True, ("bad", False, True): False, ("tiny", False, True): False,
                    ("clean", True, False): False, ("bad", True, False): False}
