from collections import Counter

import corpus_pipeline
from stowledger.llm.mixing import SCHEDULE_COLUMNS
from tests.llm.support import DOCUMENT_COLUMNS, generate_text, write_corpus
from tests.support.compare import collect_sorted_rows


def test_pipeline_removes_toxic_duplicate_and_contaminated_documents(spark, tmp_path):
    benchmark_text = generate_text(900, 20)
    long_text = generate_text(901, 4000)
    # The toxic text is synthetic test data.
    injected_docs = [
        (100, "shut up, you w0rthless 1diot", "xx", "forum"),
        (101, generate_text(1, 50), "xx", "forum"),
        (102, f"{long_text} again", "xx", "forum"),
        (103, f"{generate_text(902, 100)} {benchmark_text}", "xx", "forum"),
    ]
    forum_docs = [
        (0, long_text, "xx", "forum"),
        (1, generate_text(1, 50), "xx", "forum"),
        (2, generate_text(2, 50), "xx", "forum"),
    ]
    web_docs = [
        (doc_id, generate_text(doc_id, 400), "xx", "web") for doc_id in range(10, 60)
    ]
    mixture_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path,
            injected_docs + forum_docs + web_docs,
            [(1, benchmark_text)],
            labels=[],
        ),
    )

    assert mixture_df.columns == [*DOCUMENT_COLUMNS, *SCHEDULE_COLUMNS]
    draw_counts = Counter(collect_sorted_rows(mixture_df.select("source", "doc_id")))
    assert {doc_id for source, doc_id in draw_counts if source == "forum"} == {
        0,
        2,
        101,
    }
    assert draw_counts["forum", 0] == 2
    assert (
        30 < sum(source == "web" for source, _ in draw_counts) < 45
        and max(draw_counts["web", row[0]] for row in web_docs) == 1
    )
