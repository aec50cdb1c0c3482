"""Long documents are unpacked few at a time, however many there are."""

from __future__ import annotations

import pyarrow as pa

from talkframe.sources.transcripts import DOCUMENTS, parsed_batches


def test_few_documents_are_parsed_at_a_time():
    # Made-up documents; every third one is cut off.
    whole = '<ANNOTATION_DOCUMENT><TIME_ORDER/><TIER TIER_ID="{}"/></ANNOTATION_DOCUMENT>'
    xml = [whole.format(i)[: 30 if i % 3 == 0 else None] for i in range(3 * DOCUMENTS + 1)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(xml))), pa.array(xml)], ["n", "xml"])
    found = list(parsed_batches(iter([batch])))
    assert max(len(b) for b in found) <= DOCUMENTS
    rows = [row for b in found for row in b.to_pylist()]
    assert [row["n"] for row in rows] == list(range(len(xml)))
    tiers = [[t["tier_id"] for t in row["doc"]["tiers"]] for row in rows]
    assert tiers == [[] if i % 3 == 0 else [str(i)] for i in range(len(xml))]
