"""Repeated lines equal those that a comparison with all earlier lines finds."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from feedlens.llm.lines import LEAST_CHARS, LEAST_WORDS, drop_repeated_lines, repeated_lines, within_one_word
from tests.llm.conftest import prose


def edit_distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


WORDS = st.lists(st.sampled_from("ab"), max_size=6)


@given(WORDS, WORDS)
def test_bound_is_an_edit_distance_of_one(a, b):
    assert within_one_word(a, b) == (edit_distance(a, b) <= 1)


def brute_force(docs: dict[int, str]) -> set[tuple[int, int]]:
    earlier, found = [], set()
    for doc in sorted(docs):
        for i, line in enumerate((docs[doc] or "").split("\n")):
            words = [w for w in line.replace("\t", " ").split(" ") if w]
            if len(words) < LEAST_WORDS and len("".join(words)) >= LEAST_CHARS:
                words = list("".join(words))
            long = len(words) >= LEAST_WORDS
            if words and any(words == e or long and len(e) >= LEAST_WORDS and within_one_word(words, e) for e in earlier):
                found.add((doc, i))
            earlier.append(words)
    return found


def test_one_word_edits(spark):
    rows = []
    for i in range(60):
        words = prose(i % 7, 8 + i % 7).split()
        at = i * 5 % len(words)
        edited = [words[:at] + words[at + 1:], words[:at] + ["new"] + words[at:], words[:at] + ["new"] + words[at + 1:],
                  words[:at] + words[at + 2:], ["aa"] * (8 + i % 4)][i % 5]
        rows.append((i, "\n".join([" ".join(edited), "short line", "  " + "\t".join(prose(i, 12).split())])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    expected = brute_force(dict(rows))
    assert {tuple(r) for r in repeated_lines(docs).collect()} == expected
    for r in drop_repeated_lines(docs).collect():
        lines = rows[r.doc_id][1].split("\n")
        assert r.text == "\n".join(x for i, x in enumerate(lines) if (r.doc_id, i) not in expected)


def test_long_lines_of_few_words(spark):
    # Made-up lines; the second differs in one character, the third in many.
    line = "春天的早晨我們沿著河邊慢慢走到市場去買新鮮的水果😀和麵包"
    rows = [(1, line), (2, line.replace("早", "夜")), (3, line[::-1]), (4, "水果和麵包\n" + line), (5, "水果和麵包"),
            (6, "Subscribe to our newsletter"), (7, " Subscribe to  our newsletter")]
    found = {tuple(r) for r in repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == brute_force(dict(rows)) == {(2, 0), (4, 1), (5, 0), (7, 0)}


def test_text_of_many_lines(spark):
    """A text of 100,000 lines takes as long as many short ones with as many lines."""
    numbers = "\n".join(map(str, range(100_000)))
    docs = spark.createDataFrame([(1, "7\n99999"), (2, numbers)], "doc_id bigint, text string")
    left = drop_repeated_lines(docs).filter("doc_id = 2").first()
    assert left.n_lines == 100_000 and left.n_removed == 2
    assert left.text.split("\n") == [x for x in numbers.split("\n") if x not in ("7", "99999")]


def test_other_spaces_are_parts_of_words(spark):
    rows = [(i, f"The town had {n} people when the new bridge opened") for i, n in enumerate(["10\u00a0000", "25\u00a0500"])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(1, 0)]


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert {tuple(r) for r in repeated_lines(odd_docs).collect()} == brute_force(texts)
    left = {r.doc_id: r for r in drop_repeated_lines(odd_docs).collect()}
    assert len(left) == 12 and left[0].text is None and left[1].text == "" and left[7].text == ""
    assert drop_repeated_lines(no_docs).count() == 0
