"""The work behind exported words: they stay where they are until they are sorted for their files."""

from __future__ import annotations
from talkframe.plans.corpus import Collection, recording_sentences
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recordings_are_dealt_out_before_their_sentences_are_unpacked(spark):
    c = Collection.shared(spark, data_dir("sf0.001"))
    steps = plan(recording_sentences(c.scoped_parsed))
    # A plan lists its last step first.
    assert steps.index("Window") < steps.index("Generate") < steps.index("Exchange")
