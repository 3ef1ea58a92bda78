"""Roster documents found in a folder and decoded, then parsed like stored pages."""

import json
import os

import pyarrow.parquet as pq

from pitchtab.operators import roster as R
from pitchtab.sources import documents, tables


def test_decoded_documents_give_the_same_records(spark, sf_small, tmp_path):
    pages = pq.read_table(os.path.join(sf_small, "roster_pages.parquet")).to_pylist()
    by_doc = {}
    for p in pages:
        by_doc.setdefault(p["doc_id"], {})[p["page_no"]] = p
    folder = tmp_path / "intake"
    folder.mkdir()
    expected_names = []
    for i, (doc_id, doc_pages) in enumerate(sorted(by_doc.items())):
        name = f"{2024 + i % 2} Club Roster Profile {i}.pdf"
        expected_names.append(name)
        ordered = [doc_pages[n] for n in range(1, max(doc_pages) + 1)]
        payload = [{"text": p["text"], "tables": p["tables"]} for p in ordered]
        (folder / name).write_text(json.dumps(payload))
    (folder / "notes.txt").write_text("not a roster")
    (folder / "Club Roster Profile.pdf.part").write_text("partial")

    docs = documents.document_files(spark, str(folder), "*Roster Profile*.pdf")
    assert sorted(r.file_name for r in docs.select("file_name").collect()) == sorted(expected_names)
    decoded = documents.decode_pages(docs, documents.json_decoder)
    listing = decoded.select(
        decoded.doc_id.alias("path"), "file_name"
    ).distinct().selectExpr("path", "'x' as folder", "file_name", "0L as size_bytes", "timestamp_ntz'2025-01-01' as modified_at")
    got = R.roster_records(decoded, listing)
    original = R.player_rows(tables.roster_pages(spark, sf_small))
    assert got.count() == original.count() > 0
