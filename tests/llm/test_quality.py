from reelforge.llm import quality
from tests.llm.odd_rows import PLAIN, no_documents, odd_documents


def repeated(words):
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return len(inside)


def test_repeated_words_match_a_plain_count():
    import random

    draw = random.Random(2)
    for n in (3, 5, 6, 40, 200):
        words = [draw.choice("abc") for _ in range(n)]
        assert quality.repeated_words(words) == repeated(words)
    long = [f"w{i}" for i in range(7000)]
    assert quality.repeated_words(long + long[:9]) == 18


def test_boilerplate_counts_different_texts_of_a_host(spark):
    notice = "please read our notice about the many small things we keep for you"
    rows = [(i, f"{notice} {i}\n{'abcdefghi'[i]} text", "h1") for i in range(9)] + [(20 + i, f"{notice} 1\n{PLAIN}", "h2") for i in range(9)]
    found = {r["doc_id"]: r for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=5).collect()}
    assert all(found[i]["boilerplate_words"] == 14 and not found[i]["kept"] for i in range(9))  # digits count alike
    assert all(found[20 + i]["boilerplate_words"] == 0 and found[20 + i]["kept"] for i in range(9))  # copies of one text


def test_texts_lose_the_common_lines_of_their_host(spark):
    rows = [(i % 4 or None, f"Home | News {i}\n{'abcdefghi'[i]} {PLAIN}\n\n  home | news 7", "h1", "c") for i in range(9)]
    rows += [(50, f"Home | News 1\n{PLAIN}", "h2", None), (51, None, "h1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, common string")
    assert [r["boilerplate_words"] for r in quality.judge(docs, max_documents=5).where("doc_id < 50 OR doc_id IS NULL").collect()] == [8] * 9
    left = quality.without_boilerplate(docs, max_documents=5)
    assert left.columns == docs.columns
    expected = [(i % 4 or None, f"{'abcdefghi'[i]} {PLAIN}\n", "h1", "c") for i in range(9)] + rows[9:]
    assert sorted(map(tuple, left.collect()), key=repr) == sorted(expected, key=repr)


def test_line_limit_grows_with_the_host(spark):
    rows = [(i, f"{'Common line of words' if i < 30 else 'Own'}\ntext {'x' * i}", "h") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = lambda share: quality.judge(docs, max_documents=20, max_share=share).agg({"boilerplate_words": "sum"}).first()[0]
    assert (found(0.29), found(0.3)) == (30 * 4 + 70, 70)


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = quality.judge(docs).collect()
    assert len(rows) == docs.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[3]["n_words"] == 0 and by_id[3]["base_failed"] and not by_id[3]["kept"]
    assert by_id[0]["kept"] and by_id[0]["word_chars"] == len(PLAIN.replace(" ", ""))
    assert by_id[11]["n_dup_lines"] == 2
    assert quality.judge(no_documents(spark)).collect() == []
