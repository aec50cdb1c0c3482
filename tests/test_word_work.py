"""The words of an utterance are worked out once."""

from __future__ import annotations

from talkframe.operators.tokens import clean_tokens


def test_text_is_cut_into_words_once(spark, capsys):
    utterances = spark.createDataFrame(
        [("f", "a.xml", "a", 0, 0, "ja (lacht) x[]y")],
        "folder string, file_name string, recording string, tier_pos int, anno_pos int, text string",
    )
    words = clean_tokens(utterances)
    assert [r.form for r in words.orderBy("word_pos").collect()] == ["ja", "(lacht)", "xy"]
    capsys.readouterr()
    words.explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
