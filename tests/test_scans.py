"""Names in scanned documents, against a plain scan of the given tables."""

import pyarrow.parquet as pq
import pytest

from cairn.operators import text as ops
from cairn.plans import scans


def plain(folder):
    names = {}
    for table, column, kind in (("countries", "country", "GPE"), ("part", "p_name", "PART")):
        for name in pq.read_table(f"{folder}/{table}.parquet", columns=[column])[column].to_pylist():
            if name and name.split():
                names[tuple(name.lower().split())] = kind
    longest = max(map(len, names))
    boxes = {(r["scan_id"], r["page"], r["box"], r["text"]) for r in pq.read_table(f"{folder}/scan_boxes.parquet").to_pylist() if r["text"] is not None}
    texts, tokens, found = {}, {}, []
    for scan, page, box, text in sorted(boxes):
        texts[scan] = texts.get(scan, "") + text + "\n"
        tokens.setdefault(scan, []).extend((w, page, box) for w in text.lower().split())
    for scan, own in tokens.items():
        at = 0
        while at < len(own):
            for n in range(longest, 0, -1):
                words = tuple(w for w, _, _ in own[at : at + n])
                if len(words) == n and words in names:
                    found.append((scan, at, " ".join(words), names[words], *own[at][1:]))
                    break
            else:
                n = 1
            at += n
    return texts, sorted(found)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("in_tasks", [100_000, 0])
def test_names_are_found_across_boxes_and_pages(spark, data_root, scratch, monkeypatch, folder, in_tasks):
    monkeypatch.setattr(ops, "NAMES_IN_TASKS", in_tasks)
    texts, want = plain(f"{data_root}/{folder}")
    got = scans.scanned_document_workflow(spark, f"{data_root}/{folder}", f"{scratch}/texts")
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 100
    assert {r.scan_id: r.text for r in spark.read.parquet(f"{scratch}/texts").collect()} == texts
